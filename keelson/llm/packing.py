"""Packing of training examples into sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens.  The next piece for
it is the one, among those that fit, whose needs have the largest dot product with the room
that is left, each measured as a share of its limit: pieces that use what is plentiful go
first.  Each task packs the examples of its partition from a pool of bounded size, so at most
one sequence per task stays partly empty when examples may be cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from keelson.llm.text import batches, in_small_batches
from keelson.llm.tokens import encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Consecutive tokens of one example; ``loss`` counts the loss-bearing ones up to each token."""

    example: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def room(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit."""
        return min(tokens, int(np.searchsorted(self.loss, loss, "right")))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.example, self.start, self.ids[:n], self.loss[:n]),
                Piece(self.example, self.start + n, self.ids[n:], self.loss[n:] - self.loss[n - 1]))


class Packer:
    """Fills sequences from a pool of pieces; ``add`` and ``finish`` yield full sequences."""

    def __init__(self, limits: Limits, cut: bool, pool: int = 512) -> None:
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits, self.cut, self.size = limits, cut, pool
        self.pool: list[Piece | None] = []
        self.needs = np.zeros((2 * pool + 2, 2), np.int64)  # tokens and loss; -1 where there is no piece
        self.free: list[int] = []

    def add(self, example: int, ids: np.ndarray, bears_loss: np.ndarray) -> Iterator[list[Piece]]:
        rest = Piece(example, 0, ids, np.cumsum(bears_loss))
        while len(rest.ids):
            n = rest.room(self.limits.tokens, self.limits.loss_tokens)
            if n == len(rest.ids):
                self._put(rest)
                break
            piece, rest = rest.cut(n)
            if n == self.limits.tokens:
                yield [piece]
            else:
                self._put(piece)
            while self._count() >= self.size:
                yield self._sequence()
        while self._count() >= self.size:
            yield self._sequence()

    def finish(self) -> Iterator[list[Piece]]:
        while self._count():
            yield self._sequence()

    def _count(self) -> int:
        return len(self.pool) - len(self.free)

    def _put(self, piece: Piece) -> None:
        at = self.free.pop() if self.free else len(self.pool)
        if at == len(self.pool):
            self.pool.append(piece)
        self.pool[at] = piece
        self.needs[at] = len(piece.ids), piece.loss[-1]

    def _take(self, at: int) -> Piece:
        piece, self.pool[at] = self.pool[at], None
        self.free.append(at)
        self.needs[at] = -1
        return piece

    def _sequence(self) -> list[Piece]:
        most, out = self.limits, []
        tokens, loss = most.tokens, most.loss_tokens
        while tokens and len(out) < most.segments and self._count():
            needs = self.needs[:len(self.pool)]
            there = needs[:, 0] > 0
            fits = there & (needs[:, 0] <= tokens) & (needs[:, 1] <= loss)
            match = (needs[:, 0] * (tokens / most.tokens**2) + needs[:, 1] * (loss / most.loss_tokens**2)
                     + (1 - len(out) / most.segments) / most.segments)
            if fits.any():
                piece = self._take(int(np.where(fits, match, -1).argmax()))
            elif self.cut:
                piece = self._take(int(np.where(there, match, -1).argmax()))
                n = piece.room(tokens, loss)
                if not n:
                    self._put(piece)
                    break
                piece, rest = piece.cut(n)
                self._put(rest)
            else:
                break
            out.append(piece)
            tokens -= len(piece.ids)
            loss -= int(piece.loss[-1])
        return out


def document_examples(documents: DataFrame) -> DataFrame:
    """Documents as examples of one turn whose every token bears loss; null text is empty."""
    return documents.select("doc_id", F.array(F.struct(
        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("loss"))).alias("turns"))


def conversation_examples(conversations: DataFrame) -> DataFrame:
    """Conversations as examples, turns in order; only what the assistant says bears loss.

    Rows without ``conv_id`` have no conversation and are left out; null texts are empty.
    """
    turn = F.struct("turn", F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"))
    return (conversations.filter("conv_id is not null").groupBy(F.col("conv_id").alias("doc_id"))
            .agg(F.array_sort(F.collect_list(turn)).alias("t"))
            .select("doc_id", F.transform("t", lambda x: F.struct(x.text.alias("text"), x.loss.alias("loss"))).alias("turns")))


def pack(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), cut: bool = True, end: int = 1) -> DataFrame:
    """Packs ``examples`` (``doc_id``, ``turns``: array of text and loss) into sequences.

    One row per piece: ``doc_id``, ``start`` (tokens of its example before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit token ids), ``loss_tokens``, ``doc_tokens`` (of the whole example),
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0.  Each turn is encoded
    by itself; the id ``end`` follows the last one and bears loss if that turn does.  With
    ``cut`` examples are cut wherever that fills a sequence, else only those over a limit.
    Every token lies in exactly one piece; an empty example is its ``end``.  Repeated rows are
    examples of their own.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = encoder(tokenizer), Packer(limits, cut)
        sequence = (TaskContext.get().partitionId() << 40) - 1
        ids, sizes = [], []
        rows: list[tuple] = []

        def note(pieces: list[Piece]) -> None:
            nonlocal sequence
            sequence += 1
            offset = 0
            for x in pieces:
                rows.append((ids[x.example], x.start, len(x.ids), x.ids.astype("<u4").tobytes(), int(x.loss[-1]),
                             sizes[x.example], sequence, offset))
                offset += len(x.ids)

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

        schema = None
        for part in parts:
            if schema is None:
                schema = pa.schema([("doc_id", part.schema.field("doc_id").type), ("start", pa.int64()),
                                    ("length", pa.int64()), ("ids", pa.binary()), ("loss_tokens", pa.int64()),
                                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            names, turns = part.column("doc_id").to_pylist(), part.column("turns").flatten()
            sizes_of = part.column("turns").value_lengths().to_pylist()
            flat = [(i, loss) for i, loss in zip(np.repeat(np.arange(len(names)), sizes_of).tolist(), turns.field("loss").to_pylist())]
            done = 0
            mine: list[tuple[np.ndarray, bool]] = []
            for at, raw in batches(turns.field("text")):
                for (i, loss), got in zip(flat[at:], tokens.ids([x.decode() for x in raw])):
                    mine.append((np.frombuffer(got, "<u4"), bool(loss)))
                    if len(mine) < sizes_of[i]:
                        continue
                    mine.append((np.array([end], "<u4"), mine[-1][1]))
                    ids.append(names[i])
                    sizes.append(sum(len(x) for x, _ in mine))
                    whole = np.concatenate([x for x, _ in mine])
                    for pieces in packer.add(len(ids) - 1, whole, np.repeat([y for _, y in mine], [len(x) for x, _ in mine])):
                        note(pieces)
                    mine, done = [], done + 1
                if rows:
                    yield table()
        for pieces in packer.finish():
            note(pieces)
        if rows:
            yield table()

    kind = examples.schema["doc_id"].dataType.simpleString()
    silent = F.array(F.struct(F.lit("").alias("text"), F.lit(True).alias("loss")))
    turns = F.when(F.size("turns") > 0, F.transform("turns", lambda x: F.struct(x["text"].alias("text"), x["loss"].alias("loss")))).otherwise(silent)
    return in_small_batches(examples).select("doc_id", turns.alias("turns")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
             "sequence_id long, offset long")
