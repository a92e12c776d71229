"""The chunked per-key computations equal a plain per-key walk, with a hot key,
a null key, null values and ties."""

import random

from pyspark.sql import functions as F

from keelson.operators import ordered


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((key, i, rnd.randint(0, 40), val))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, ch long, v long").withColumn(
        "chunk", (F.col("seq") / 37).cast("long"))


def _by_key(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(r[0], []).append(r)
    return groups


def test_running_stats_match_walk(spark):
    rows = _rows()
    out = ordered.running_stats(_frame(spark, rows), ["k"], ["seq"], F.col("chunk"), "v",
                                {"n": "n", "sum": "s", "max": "x", "min": "m"})
    got = {r["seq"]: (r["n"], r["s"], r["x"], r["m"]) for r in out.collect()}
    for items in _by_key(rows).values():
        seen = []
        for r in items:
            if r[3] is not None:
                seen.append(r[3])
            want = (len(seen), sum(seen) if seen else None, max(seen) if seen else None, min(seen) if seen else None)
            assert got[r[1]] == want


def test_max_before_previous_row_and_row_number(spark):
    rows = _rows(11)
    df = _frame(spark, rows)
    mx = {r["seq"]: r["mb"] for r in ordered.max_before(df, ["k"], ["seq"], F.col("chunk"), "v", "mb").collect()}
    prev = {r["seq"]: (r["p"]["v"] if r["p"] else "none")
            for r in ordered.previous_row(df, ["k"], ["seq"], F.col("chunk"), ["v"], "p").collect()}
    rank = {r["seq"]: r["rn"] for r in ordered.row_number(df, ["k"], ["seq"], F.col("chunk"), "rn").collect()}
    whole = {r["seq"]: r["rn"] for r in ordered.row_number(df, [], ["seq"], F.col("chunk"), "rn").collect()}
    last = {r["seq"]: r["l"] for r in ordered.last_non_null(df, ["k"], ["seq"], F.col("chunk"), "v", "l").collect()}
    for items in _by_key(rows).values():
        best, before, latest = None, "none", None
        for i, r in enumerate(items, start=1):
            assert mx[r[1]] == best
            assert prev[r[1]] == before
            assert rank[r[1]] == i
            if r[3] is not None:
                latest = r[3]
            assert last[r[1]] == latest
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
            before = r[3]
    assert sorted(whole.values()) == list(range(1, len(rows) + 1))
    assert all(whole[s] == s + 1 for s in whole)


def test_numbered_rows_are_moved_in_runs_of_bounded_size(spark, scratch, monkeypatch):
    # One key has most rows, and some rows have none.
    rows = [(None if i % 11 == 0 else "hot" if i % 5 else "k", (i * 37) % 501, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, i int")
    monkeypatch.setattr(ordered, "work_dir", lambda *_: f"{scratch}/runs")
    runs = ordered.numbered(df, ["k"], ["t", "i"], "n", rows=40)
    whole = ordered.row_number(df, ["k"], ["t", "i"], F.lit(0), "n")
    assert sorted(map(str, runs.collect())) == sorted(map(str, whole.select(runs.columns).collect()))
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/runs").groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 8 and max(sizes) < 120
