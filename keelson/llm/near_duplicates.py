"""Near-duplicate documents by probability MinHash, banding and exact verification.

A text is the bag of its five-word shingles, weighted by 1 + ln(occurrences).  Every
shingle sends out arrivals of a Poisson process with its weight as rate; each arrival falls
on one of the signature's registers, which keep the shingle that came first.  A text is
done as soon as no later arrival can win a register.  The share of equal registers of two
texts estimates their probability Jaccard similarity.

Texts that agree in a whole band of registers are candidates, and a link is a pair whose
shingle sets have a Jaccard similarity of at least the threshold.  All candidates of a band are
first compared with one of them.  Where several classes remain, their texts are met anew by how they
differ from what most of them share, and in each such group with a few pivots, several times more in
each round, and only if they are not in one class yet.  So a crowd of copies costs comparisons in
proportion to its size, while no pair of different classes that can be a link goes unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from keelson.llm.storage import sent_if_small, stored
from keelson.llm.text import LETTERS, Words, batches, in_small_batches, mix, windows

SHINGLE = 5
BANDS, ROWS = 26, 6
REGISTERS = BANDS * ROWS
#: How many times more pivots a bucket has in each round.
GROWTH = 8

_MIXERS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Five-word shingles; a shorter text is one shingle of all its words."""
    return windows(words, min(SHINGLE, max(1, len(words))))


def signatures(texts: list[np.ndarray]) -> np.ndarray:
    """One row of registers per text, given the shingles of each."""
    bags = [np.unique(x, return_counts=True) for x in texts]
    sizes = [len(x) for x, _ in bags]
    owner = np.repeat(np.arange(len(texts)), sizes)
    item = np.concatenate([x for x, _ in bags]) if bags else np.zeros(0, np.uint64)
    rate = 1 + np.log(np.concatenate([n for _, n in bags])) if bags else np.zeros(0)
    first = np.full(len(texts) * REGISTERS, np.inf)
    winner = np.zeros(len(texts) * REGISTERS, np.uint64)
    last = np.full(len(texts), np.inf)
    time, turn = np.zeros(len(item)), 0
    while len(item):
        turn += 1
        draw = mix(item + np.uint64(turn * 0xA0761D6478BD642F % 2**64))
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / rate
        open_ = time < last[owner]
        owner, item, rate, time, draw = owner[open_], item[open_], rate[open_], time[open_], draw[open_]
        place = owner * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = item[won]
        last = first.reshape(-1, REGISTERS).max(axis=1)
    return winner.reshape(-1, REGISTERS)


def _sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(977))
    for part in parts:
        for at, texts in batches(part.column("text")):
            words = Words([x.lower() for x in texts], LETTERS)
            hashes, bounds = words.hashes, words.bounds
            each = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
            values = signatures([shingles(x) for x in each]).reshape(-1, BANDS, ROWS)
            keys = mix((values * _MIXERS).sum(axis=2, dtype=np.uint64) + band).view(np.int64)
            whole = np.array([_whole(x, raw) for x, raw in zip(each, texts)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").slice(at, len(texts)), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                 pa.array([k if len(x) else k[:0] for k, x in zip(keys, each)], pa.list_(pa.int64()))],
                ["doc_id", "high", "low", "bands"])


def _whole(words: np.ndarray, raw: bytes) -> tuple[int, int]:
    """128 bits that tell the word sequence; the bytes themselves where there is no word."""
    values = words if len(words) else np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    places = np.arange(1, len(values) + 1, dtype=np.uint64)
    return tuple(int(mix(values + mix(places * np.uint64(k))).sum(dtype=np.uint64).view(np.int64))
                 for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


@F.arrow_udf(T.BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text in order, as 32-bit hashes.

    Two shingles of one text rarely share a hash, which moves a similarity by one shingle.
    """
    out = []
    for _, raw in batches(texts):
        words = Words([x.lower() for x in raw], LETTERS)
        hashes, bounds = words.hashes, words.bounds
        out += [np.unique((shingles(hashes[a:b]) >> np.uint64(32)).astype("<u4")).tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.array(out, pa.binary())


@F.pandas_udf(T.DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity of two shingle sets."""
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a, b)):
        every = np.concatenate([np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")])
        every.sort(kind="stable")  # merges two sorted runs
        both = np.count_nonzero(every[1:] == every[:-1])
        out[i] = both / max(1, len(every) - both)
    return pd.Series(out)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id that its links reach, for every id in ``a``, ``b``.

    Alternates between hanging larger neighbours and smaller neighbours on the least one
    until nothing moves; long chains shrink to stars in logarithmically many rounds.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct("u", F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u <> v").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = now


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the least doc_id of its class, for every document.

    A class is what links between near duplicates join, directly or through others.  Only
    ``doc_id`` and ``text`` are read.  A null text counts as empty; texts without any word are
    equal only if their bytes are.  A document whose text has no near duplicate is a class
    of its own.  Rows with equal doc_id and text give equal rows; a null doc_id stays null.
    """
    docs = in_small_batches(documents).select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, high long, low long, bands array<long>"),
        "sketches")
    # Equal word sequences are one text from here on, told by its least document.
    texts = stored(sketches.groupBy("high", "low").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
                   .filter("id is not null"), "texts")
    entries = texts.select("id", F.explode("bands").alias("bucket"))
    crowds = entries.groupBy("bucket").agg(F.count("id").alias("n"), F.min("id").alias("pivot")).filter("n > 1")
    members = stored(entries.join(crowds, "bucket"), "buckets")
    wanted = stored(members.select(F.col("id").alias("doc_id")).distinct(), "wanted")
    bodies = (docs.join(sent_if_small(wanted), "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.first("text").alias("text"))
              .select("doc_id", shingle_set("text").alias("shingles")))
    bodies = stored(bodies, "bodies")

    found = _Classes(bodies, threshold)
    found.compare(_with_pivot(members))
    mixed = stored(_mixed(members, found.roots), "mixed")
    if not mixed.isEmpty():
        members, closest = _by_differences(mixed, bodies, threshold)
        largest, pivots = members.agg(F.max("n")).first()[0] or 0, 1
        pairs = _with_pivot(members).union(closest).distinct()
        while True:
            found.compare(pairs.join(found.tested, ["a", "b"], "left_anti"))
            if pivots >= largest or largest <= 2:
                break
            pivots *= GROWTH
            pairs, largest = _unsettled(members, found.roots, pivots)
    roots = found.roots
    classes = texts.select("high", "low", "id")
    classes = classes.join(roots, "id", "left").select("high", "low", F.coalesce("root", "id").alias("class_id"))
    return sketches.select("doc_id", "high", "low").join(classes, ["high", "low"], "left").select("doc_id", "class_id")


def _compare(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    one = bodies.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = bodies.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(two, "b").join(one, "a")
            .select("a", "b", similarity("set_a", "set_b").alias("similarity")))


class _Classes:
    """The pairs compared so far, and the classes (``id``, ``root``) that their links make."""

    def __init__(self, bodies: DataFrame, threshold: float) -> None:
        self.bodies, self.threshold = bodies, threshold
        self.tested = self.links = self.roots = None

    def compare(self, pairs: DataFrame) -> None:
        checked = stored(_compare(pairs, self.bodies), "pairs")
        found = checked.filter(F.col("similarity") >= self.threshold).select("a", "b")
        tested = checked.select("a", "b")
        self.tested = tested if self.tested is None else self.tested.union(tested)
        self.links = found if self.links is None else self.links.union(found)
        if self.roots is None or not found.isEmpty():
            self.roots = components(self.links)


def _with_pivot(members: DataFrame) -> DataFrame:
    """Pairs of each member with the first of its bucket."""
    return members.filter("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()


def _mixed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with their class as ``root``, of buckets of three or more that hold several classes."""
    marked = members.filter("n > 2").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = marked.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x <> y")
    return marked.join(mixed.select("bucket"), "bucket", "left_semi")


def _list_shingles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        sets = [np.frombuffer(x, "<u4") for x in part.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets], np.int64)
        if sizes.sum():
            yield pa.RecordBatch.from_arrays(
                [part.column("family").take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
                 pa.array(np.concatenate(sets).astype(np.int64))], ["family", "shingle"])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _difference(shingles: pd.Series, consensus: pd.Series) -> pd.Series:
    """Shingles that only one of the two has."""
    return pd.Series([np.setxor1d(np.frombuffer(x, "<u4").astype(np.int64), () if y is None else y).astype(np.int64)
                      for x, y in zip(shingles, consensus)], dtype=object)


def _by_differences(mixed: DataFrame, bodies: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """New buckets for texts that share bands without being one class, and pairs to compare besides.

    Many edits of one original meet in its bands, though most of them are too far from each other.  So
    each text of such a family is told by how it differs from what most of the family have.  Two texts
    with differences x and y have x + y - 2 (x and y) shingles apart, which must be at most
    (1 - t) / (1 + t) of both sizes for a similarity of t.  With s = size of x - that share of the text's own
    size, they therefore have (s + s') / 2 differences in common.  Where that is none, both are as near to the
    family's nearest text, and one pair each settles them.  Else they share one of their rarest differences:
    a text needs a bucket for each but the last few, which could not be all that two have in common.
    """
    kind = bodies.schema["doc_id"].dataType.simpleString()
    families = components(mixed.select(F.col("pivot").alias("a"), F.col("id").alias("b"))).withColumnRenamed("root", "family")
    texts = stored(bodies.join(families, F.col("doc_id") == F.col("id")).select("id", "family", "shingles"), "families")
    sizes = texts.groupBy("family").agg(F.count("id").alias("size"))
    usual = (texts.mapInArrow(_list_shingles, f"family {kind}, shingle long").groupBy("family", "shingle").agg(F.count("shingle").alias("n"))
             .join(sizes, "family").filter("2 * n > size").groupBy("family").agg(F.collect_list("shingle").alias("consensus")))
    apart = F.size("differences") - (1 - threshold) / (1 + threshold) * F.length("shingles") / 4
    told = stored(texts.join(usual, "family", "left").withColumn("differences", _difference("shingles", "consensus"))
                  .select("id", "family", "differences", apart.alias("s")), "differences")
    nearest = told.groupBy("family").agg(F.min(F.struct("s", "id")).alias("nearest"))
    each = told.select("id", "family", "s", F.explode("differences").alias("e"))
    shared = each.groupBy("family", "e").agg(F.count("id").alias("c")).filter("c > 1")
    own = Window.partitionBy("id")
    common = F.greatest(F.lit(1), F.ceil((F.col("s") + F.col("nearest.s")) / 2 - 1e-6))
    needed = (each.join(shared, ["family", "e"]).join(nearest, "family").withColumn("k", F.count("e").over(own))
              .withColumn("place", F.row_number().over(own.orderBy("c", "e"))).filter(F.col("place") <= F.col("k") - common + 1)
              .select(F.xxhash64("family", "e").alias("bucket"), "id", "s", "k"))
    needed = stored(needed, "needed")
    crowds = needed.groupBy("bucket").agg(F.count("id").alias("n"), F.min("id").alias("pivot")).filter("n > 1")
    near = told.join(nearest, "family").filter(F.col("id") != F.col("nearest.id")).select(
        F.least("id", "nearest.id").alias("a"), F.greatest("id", "nearest.id").alias("b"))
    return stored(needed.join(crowds, "bucket"), "buckets"), near


def _unsettled(members: DataFrame, roots: DataFrame, pivots: int) -> tuple[DataFrame, int]:
    """Pairs to compare in buckets that still hold several classes, and the largest such bucket.

    About ``pivots`` members of a bucket, drawn by hash, are compared with all members of other
    classes; every member is drawn once ``pivots`` reaches the bucket's size.  A pair is left out if it
    would need more differences in common than either text shares with any other.
    """
    marked = stored(_mixed(members, roots), "mixed")
    drawn = marked.filter(F.pmod(F.xxhash64("id"), F.col("n")) < pivots).select(
        F.col("bucket").alias("b"), F.col("id").alias("p"), F.col("root").alias("p_root"), F.col("s").alias("p_s"), F.col("k").alias("p_k"))
    possible = (F.col("s") + F.col("p_s")) / 2 <= F.least("k", "p_k") + 1e-6
    pairs = (marked.join(drawn, (F.col("bucket") == F.col("b")) & (F.col("root") != F.col("p_root")) & possible)
             .select(F.least("id", "p").alias("a"), F.greatest("id", "p").alias("b")).distinct())
    return pairs, marked.agg(F.max("n")).first()[0] or 0
