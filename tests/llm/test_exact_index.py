"""Exact duplicates against grouping in memory, on documents made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import exact_index
from keelson.llm.exact_index import build_index, exact_duplicates, split_buckets

SCHEMA = "doc_id long, text string, digest string, bucket int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [None, "", " ", "a", "A", "a ", "x" * 300_000, "x" * 300_000, "é", "é"]
    texts += [f"text {rng.randrange(150)}" for _ in range(400)] + ["the same"] * 200
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def _expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
            for i, t in rows}


# The second key is the same for all texts of one length, so that most keys have several texts.
@pytest.mark.parametrize("by_length", [False, True])
def test_copies_are_found_whatever_the_key(spark, rows, by_length, monkeypatch):
    key = F.shiftleft(F.length("text").cast("long"), 58) if by_length else None
    monkeypatch.setattr(exact_index, "HELD_BYTES", 1000)
    docs = spark.createDataFrame([(i, t, "d", 1) for i, t in rows], SCHEMA)
    got = exact_duplicates(docs, key, capacity=20).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _expected(rows) and len(got) == len(rows)


def test_index_has_each_text_once_in_the_bucket_of_its_key(spark, rows):
    index, _ = build_index(spark.createDataFrame([(i, t, "d", 1) for i, t in rows], SCHEMA), capacity=20)
    entries = index.collect()
    assert len(entries) == len({t or "" for _, t in rows}) and sum(r["group_size"] for r in entries) == len(rows)
    spans = {}
    for r in entries:
        spans.setdefault(r["bucket"], []).append(r["key"] % 2**64)
    ordered = sorted((min(x), max(x)) for x in spans.values())
    assert len(spans) > 4 and all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    assert max(map(len, spans.values())) <= 20


def test_a_full_bucket_splits_and_the_directory_doubles():
    got = split_buckets(np.array([0, 0, 0, 0, 5, 5, 1, 1]), 6)
    assert got.depth == 3 and [len(set(got.buckets[s])) for s in (slice(0, 4), slice(4, 5), slice(5, 6), slice(6, 8))] == [1] * 4
    assert len(set(got.buckets)) == 4
    assert split_buckets(np.array([3, 3]), 6).depth == 0
    assert split_buckets(np.array([9, 0]), 6).depth == 1  # no further bit to split by


def test_missing_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (1, "c")], "doc_id long, text string")
    got = sorted(((r[0], r[1], r[2], r[3]) for r in exact_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 1, True), (1, 1, 1, True)], key=str)
    assert exact_duplicates(docs.limit(0)).collect() == []
