"""Quality rules: repetition counts, and divergence from how a language usually looks.

A text's share of each class of characters and of each common word is compared with the
same shares over all documents of a language by the Jensen-Shannon distance.  Every language in
the table has such a reference.  The closest of a text's own language and those with a list of
common words counts, so a wrong tag does no harm to texts in the latter.  Texts below a minimum length are not
judged by it, since a few words never look like a whole language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from keelson.llm.storage import stored
from keelson.llm.text import LETTERS, VISIBLE, Words, batches, in_small_batches, windows

#: Common words of some languages; texts in others hold few of them, as do their references.
COMMON = {
    "en": "the of and to in is that it with as was on be by are at from this have for or an not which a he",
    "fr": "le la les de des du et un une en est que qui dans pour par sur au ne pas avec plus ce il elle se",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden",
    "es": "el la los las de del y que en un una es por con para se no su al lo como más o pero sus le",
}
WORDS = sorted({x for words in COMMON.values() for x in words.split()})
SYMBOLS = b"#*$%&|<>"
#: Classes of bytes; what none of them has is the last class.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\v\f",
           b".,;:!?'\"()-", bytes(range(0x80, 0x100))]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    kind = np.full(256, len(CLASSES), np.int64)
    for i, x in enumerate(CLASSES):
        kind[list(x)] = i
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    hashes = Words([x.encode() for x in WORDS], LETTERS).hashes
    order = np.argsort(hashes)
    return kind, symbol, hashes[order], order


def _measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, symbol, common, order = _tables()
    for part in parts:
        for at, raw in batches(part.column("text")):
            n = len(raw)
            words = Words(raw, VISIBLE)
            hashes, data = words.hashes, words.data
            owner = np.repeat(np.arange(n), np.diff(words.offsets))
            # Every character has one byte that does not continue another.
            lead = (data & 0xC0) != 0x80
            counts = [np.diff(words.bounds), np.bincount(owner[words.inside & lead], minlength=n),
                      np.bincount(owner[symbol[data]], minlength=n), np.array([_repeated_lines(x) for x in raw]),
                      np.array([_repeated_words(hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])])]
            classes = np.bincount(owner * 8 + kind[data], minlength=8 * n).reshape(n, 8)
            classes[:, kind[10]] -= 1  # the line break that parts texts
            low = Words([x.lower() for x in raw], LETTERS)
            found = np.minimum(np.searchsorted(common, low.hashes), len(common) - 1)
            word = np.where(common[found] == low.hashes, order[found], len(WORDS))
            text = np.repeat(np.arange(n), np.diff(low.bounds))
            size = len(WORDS) + 1
            usual = np.bincount(text * size + word, minlength=size * n).reshape(n, size)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").slice(at, n), part.column("lang").slice(at, n),
                 *[pa.array(x.astype(np.int64)) for x in counts],
                 pa.array(list(classes.astype(np.int32))), pa.array(list(usual.astype(np.int32)))],
                ["doc_id", "lang", *COUNTS, "classes", "common"])


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray) -> int:
    """Words in three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    _, which, n = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(n[which] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[twice + i] = True
    return int(covered.sum())


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's shares from those of ``reference``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def judge_quality(documents: DataFrame, most_classes: float = 0.32, most_common: float = 0.35,
                  least_words: int = 50) -> DataFrame:
    """``doc_id``, counts and verdict of every row of ``documents`` (``doc_id``, ``text``, ``lang``).

    ``class_distance`` and ``common_distance`` are those to the closest language, and ``usual``
    is false if either exceeds its limit in a text of ``least_words`` words or more.  Without any
    reference every text is usual.  A null
    text is empty; a text without any common word has a common distance of about 0.4.  Rows with a null
    ``lang`` are compared with all languages but feed no reference.
    """
    docs = documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = stored(in_small_batches(docs).mapInArrow(_measure, f"doc_id {kind}, lang string, " + ", ".join(f"{x} long" for x in COUNTS)
                                      + ", classes array<int>, common array<int>"), "measured")
    sums = [F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(c)
            for c, n in (("classes", len(CLASSES) + 1), ("common", len(WORDS) + 1))]
    references = [(x["lang"], np.array(x["classes"], float), np.array(x["common"], float))
                  for x in measured.filter("lang is not null").groupBy("lang").agg(*sums).collect()]

    def closest(lang: pd.Series, classes: pd.Series, common: pd.Series) -> pd.DataFrame:
        if not references or not len(classes):
            return pd.DataFrame({"classes": np.zeros(len(classes)), "common": np.zeros(len(classes))})
        a, b = np.stack(classes.to_list()), np.stack(common.to_list())
        every = np.full((len(references), 2, len(a)), np.inf)
        for i, (name, x, y) in enumerate(references):
            rows = np.flatnonzero((name in COMMON) | lang.isna() | (lang == name))
            every[i, 0, rows], every[i, 1, rows] = distance(a[rows], x), distance(b[rows], y)
        best = every.sum(axis=1).argmin(axis=0)
        return pd.DataFrame({"classes": every[best, 0, np.arange(len(a))], "common": every[best, 1, np.arange(len(a))]})

    near = F.pandas_udf(closest, T.StructType([T.StructField("classes", T.DoubleType()), T.StructField("common", T.DoubleType())]))
    return (measured.withColumn("near", near("lang", "classes", "common"))
            .select("doc_id", *COUNTS, F.col("near.classes").alias("class_distance"), F.col("near.common").alias("common_distance"))
            .withColumn("usual", (F.col("n_words") < least_words) | (
                (F.col("class_distance") <= most_classes) & (F.col("common_distance") <= most_common))))
