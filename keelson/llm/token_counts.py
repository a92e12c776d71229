"""Token counts of whole documents; huge ones are encoded in overlapping chunks.

Neighbouring chunks are spliced where both encodings start a word at the same character.
Such a place is proven stable: the split into words depends only on what follows it, and the
left chunk, itself spliced at a proven place, saw enough text behind it.  Where an overlap has
no common place, for instance inside a very long word, it is widened until it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.text import batches, in_small_batches
from keelson.llm.tokens import Encoder, encoder

CHUNK, OVERLAP = 1 << 15, 256


class _Chunk:
    """An encoded piece of a text: where its words start, and how many tokens come before each."""

    def __init__(self, tokens: Encoder, text: str, start: int, end: int) -> None:
        got = tokens.library.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if x is None else x for x in got.word_ids], np.int64)
        spans = np.array(got.offsets, np.int64).reshape(-1, 2)
        first = np.flatnonzero(np.diff(words, prepend=-2))
        self.end, self.length = min(end, len(text)), len(words)
        self.before = dict(zip((spans[first, 0] + start).tolist(), first.tolist()))


def count_in_chunks(tokens: Encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, as if it were encoded at once."""
    total = start = 0
    left = _Chunk(tokens, text, 0, chunk)
    while left.end < len(text):
        width = overlap
        while True:
            at = max(start, left.end - width)
            right = _Chunk(tokens, text, at, left.end + max(chunk, width))
            stable = left.end - tokens.longest_special
            common = [x for x in left.before if start <= x < stable and x in right.before]
            if common:
                break
            width *= 4
        splice = max(common)
        total += left.before[splice] - left.before.get(start, 0)
        start, left = splice, right
    return total + left.length - left.before.get(start, 0)


def count_tokens(documents: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``documents``.

    ``tokenizer`` is the path of a ``tokenizers`` file.  Begin and end tokens are not
    counted; special strings inside a text count as the library takes them.  A null text
    counts as empty, with no tokens.  Only ``doc_id`` and ``text`` are read, and repeated rows
    are counted each.
    """
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for part in parts:
            for at, raw in batches(part.column("text")):
                texts = [x.decode() for x in raw]
                short = iter(tokens.ids([x for x in texts if len(x) <= chunk]))
                n = [count_in_chunks(tokens, x, chunk, overlap) if len(x) > chunk else len(next(short)) // 4
                     for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").slice(at, len(texts)), pa.array([len(x) for x in raw], pa.int64()),
                     pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    docs = in_small_batches(documents).select("doc_id", "text")
    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
