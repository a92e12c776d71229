"""Document likelihood under a subword unigram model, summed over all segmentations.

The pieces are those of an existing vocabulary; their scores are log-probabilities learned
from the training documents.  A word's probability is the sum over every way to build it from
pieces, found by a forward recursion in log space; a text is its words and one end.

A word is the same wherever it occurs, so documents are read in blocks: a block asks for each
of its distinct words once, the whole corpus' words are counted and scored once, and the
answers go back to the blocks.  What is shuffled are distinct words per block, not all words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from keelson.llm.storage import stored
from keelson.llm.text import batches, in_small_batches

#: Bytes of text in a block.
BLOCK = 1 << 25
#: Words that are handed over at once.
WORDS = 50_000
_START = "▁"


def _read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of their block's words, and those words with training counts."""
    block = TaskContext.get().partitionId() << 32
    places: dict[bytes, int] = {}
    trained = np.zeros(1 << 16, np.int64)
    size = 0

    def words() -> Iterator[pa.RecordBatch]:
        rest = iter(places)
        for first in range(0, len(places), WORDS):
            some = list(islice(rest, WORDS))
            n = len(some)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.nulls(n, ids), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.int64()),
                 pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), pa.array(some, pa.binary()),
                 pa.array(np.arange(first, first + n)), pa.array(trained[first:first + n])], names)

    names = ["block", "doc_id", "training", "n_words", "which", "times", "word", "place", "trained"]
    ids = pa.int64()
    for part in parts:
        ids = part.schema.field("doc_id").type
        training = part.column("training").to_pylist()
        for at, texts in batches(part.column("text")):
            rows, n = [], len(texts)
            for learns, text in zip(training[at:at + n], texts):
                found = Counter(text.lower().split())
                which = np.array([places.setdefault(x, len(places)) for x in found], "<i4")
                times = np.array(list(found.values()), "<i4")
                rows.append((found.total(), which.tobytes(), times.tobytes()))
                if len(places) > len(trained):
                    trained = np.concatenate([trained, np.zeros(len(places), np.int64)])
                if learns:
                    trained[which] += times
                size += len(text) + 1
            count, which, times = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), part.column("doc_id").slice(at, n), pa.array(training[at:at + n], pa.bool_()),
                 pa.array(count, pa.int64()), pa.array(which, pa.binary()), pa.array(times, pa.binary()),
                 pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
            if size >= BLOCK:
                yield from words()
                places.clear()
                trained[:] = 0
                block, size = block + 1, 0
    yield from words()


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _segments(path: str):
    """Counts the pieces of the vocabulary's own segmentation of the training words."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path)
        total = np.zeros(vocabulary.get_piece_size())
        for part in parts:
            words = [x.decode() for x in part.column("word").to_pylist()]
            found = vocabulary.encode(words, num_threads=1)
            times = np.repeat(part.column("n").to_numpy(zero_copy_only=False), [len(x) for x in found])
            if len(times):
                total += np.bincount(np.concatenate([np.array(x, int) for x in found]), times, len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["piece", "n"])

    return count


class Lattice:
    """All segmentations of a word: ``scores`` has the natural log-probability of each piece."""

    def __init__(self, scores: dict[str, float], fallback: np.ndarray) -> None:
        self.scores, self.fallback = scores, fallback
        self.longest = max(map(len, scores), default=1)

    def word(self, word: str) -> float:
        """Log-probability of a word with all its segmentations together.

        A character that is no piece is spelled by its bytes, so no word is impossible.
        """
        text = _START + word
        get, longest, sums = self.scores.get, self.longest, [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(end - longest if end > longest else 0, end):
                score = get(text[start:end])
                if score is not None:
                    ways.append(sums[start] + score)
            if text[end - 1] not in self.scores:
                ways.append(sums[end - 1] + float(self.fallback[list(text[end - 1].encode())].sum()))
            best = max(ways)
            sums.append(best + math.log(sum([math.exp(x - best) for x in ways])) if len(ways) > 1 else best)
        return sums[-1]


def lattice_of(counts: dict[int, float], ends: int, path: str) -> tuple[Lattice, float]:
    """The lattice with pieces scored by their share of ``counts``, and the end's score.

    Half an occurrence is added to every piece, so that new ones stay possible.
    """
    vocabulary = _vocabulary(path)
    size = vocabulary.get_piece_size()
    total = sum(counts.values()) + ends + 0.5 * (size + 1)
    score = {i: math.log((counts.get(i, 0) + 0.5) / total) for i in range(size)}
    pieces, fallback = {}, np.zeros(256)
    for i in range(size):
        if vocabulary.is_byte(i):
            fallback[int(vocabulary.id_to_piece(i)[3:5], 16)] = score[i]
        elif not vocabulary.is_control(i) and not vocabulary.is_unknown(i):
            pieces[vocabulary.id_to_piece(i)] = score[i]
    return Lattice(pieces, fallback), math.log((ends + 0.5) / total)


def score_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Likelihoods of all rows of ``documents`` (``doc_id``, ``text``, ``training``).

    Texts are lower-cased (A-Z) and split at white space.  ``vocabulary`` is the path of a
    ``sentencepiece`` model with bytes as fallback.  Only rows whose ``training`` is true teach.
    Columns: ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10 of the add-one unigram probability) and ``score``
    (log10 probability over all segmentations).  A null text is an end alone.
    """
    docs = in_small_batches(documents).select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(docs.mapInArrow(
        _read, f"block long, doc_id {kind}, training boolean, n_words long, which binary, times binary, "
               "word binary, place long, trained long"), "blocks")
    asked = blocks.filter("word is not null").select("block", "word", "place", "trained")
    texts = blocks.filter("word is null").select("block", "doc_id", "training", "n_words", "which", "times")
    words = stored(asked.groupBy("word").agg(F.sum("trained").alias("n")), "words")

    ends = texts.filter("training").count()
    known = words.filter("n > 0")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    pieces = known.mapInArrow(_segments(vocabulary), "piece long, n long").groupBy("piece").agg(F.sum("n"))
    # At most one count per piece of the vocabulary.
    counts = {x[0]: x[1] for x in pieces.collect()}

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, _ = lattice_of(counts, ends, vocabulary)
        for part in parts:
            found = [lattice.word(x.decode()) for x in part.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), pa.array(found, pa.float64())],
                                             ["word", "n", "score"])

    scored = words.mapInArrow(score, "word binary, n long, score double")
    answers = asked.select("block", "place", "word").join(scored, "word").select(
        F.col("block").alias("asked_by"), "place", "n", "score")
    end = lattice_of(counts, ends, vocabulary)[1]

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("place").to_numpy())
        n, score = answers.column("n").to_numpy()[order], answers.column("score").to_numpy()[order]
        base = np.log10(n + 1.0)
        sums = []
        for x, y in zip(texts.column("which"), texts.column("times")):
            which, times = np.frombuffer(x.as_py(), "<i4"), np.frombuffer(y.as_py(), "<i4")
            sums.append((times[n[which] > 0].sum(), times @ base[which], times @ score[which]))
        seen, plain, whole = np.array(sums, float).reshape(-1, 3).T
        tokens = texts.column("n_words").to_numpy() + 1
        return pa.table({
            "doc_id": texts.column("doc_id"), "training": texts.column("training"), "n_tokens": tokens,
            "n_known": seen.astype(np.int64) + (ends > 0), "train_tokens": np.full(len(tokens), total, np.int64),
            "base_score": plain + math.log10(ends + 1) - tokens * math.log10(total + distinct + 1),
            "score": (whole + end) / math.log(10)})

    return texts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        finish, f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
