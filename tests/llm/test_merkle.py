"""The manifest against a plain tree in memory, on documents made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from keelson.llm import merkle
from keelson.llm.merkle import addresses, build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string"


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def path(tree, i):
    for nodes in tree[:-1]:
        first = i - i % 8
        yield nodes[first:i], nodes[i + 1:first + 8]
        i //= 8


def expected(rows, now):
    """What each row's proof says, given the current rows by id."""
    names = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in names}
    built = {x: levels([leaf(r) for r in trees[x]]) for x in names}
    top = levels([built[x][-1][0] for x in names])
    for k, name in enumerate(names):
        for i, row in enumerate(trees[name]):
            steps = [*path(built[name], i), *path(top, k)]
            folded = leaf(now[row[0]]) if row[0] in now else None
            for before, after in steps if folded else ():
                folded = digest([*before, folded, *after])
            yield (row[0], leaf(row), built[name][-1][0], top[-1][0], digest(x for s in steps for part in s for x in part),
                   folded, folded == top[-1][0])


def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "CHUNK_ROWS", 1000)
    names = [None, "", "en", "é", "zz", *(f"l{i}" for i in range(12))]
    rows = [(i * 7, None if i % 5 == 0 else "web", names[0 if i == 3 else 2 if i % 3 else i % 17], i, None if i % 11 == 0 else f"Text é {i}",
             "t", "p") for i in range(7000)]  # over 4096 in one language, so that its blocks have a block above them
    rows += [(None, "a", "en", 1, "x" * 100_000, "t", "p")]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))).filter("doc_id is null or doc_id <> 7")
    now = {r["doc_id"]: tuple(r) for r in changed.collect()}
    got = build_manifest(docs).verify(changed).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows, now)))


def test_empty_single_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_manifest(none).root is None and build_manifest(none).verify(none).collect() == []
    row = (1, "web", "en", 3, "abc", "t", "p")
    one = spark.createDataFrame([row], SCHEMA)
    assert build_manifest(one).root == leaf(row)
    twice = one.union(one)
    assert [r["verified"] for r in build_manifest(twice).verify(twice).collect()] == [True, True]
    other = one.union(one.withColumn("text", F.lit("abd")))
    assert [r["verified"] for r in build_manifest(twice).verify(other).collect()] == [False, False]


def test_addresses_hold_every_node_once_with_subtrees_together():
    for levels_ in range(1, 6):
        places = addresses(levels_)
        assert sorted(int(x) for level in places for x in level) == list(range((8 ** levels_ - 1) // 7))
    top, *_, low = addresses(4)
    assert top[0] == 0 and list(addresses(4)[1]) == list(range(1, 9))
    assert list(low[:8]) == list(range(10, 18))  # right after the node above them
