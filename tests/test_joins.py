"""Interval joins and the as-of team lookup equal brute-force pairings."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from keelson.operators.joins import interval_join, interval_pairs, stream_interval_join
from keelson.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _side(seed, n, name):
    rnd = random.Random(seed)
    return [(rnd.choice([1, 1, 1, 2, 3]), i, T0 + dt.timedelta(seconds=rnd.randint(0, 400)), f"{name}{i}")
            for i in range(n)]


def test_interval_pairs_bounds_included(spark):
    left = [(1, 0, T0, "l0")]
    right = [(1, 0, T0 + dt.timedelta(seconds=30), "r0"), (1, 1, T0 - dt.timedelta(seconds=30), "r1"),
             (1, 2, T0 + dt.timedelta(seconds=30, microseconds=1), "r2"), (2, 3, T0, "r3")]
    l = spark.createDataFrame(left, "key int, lid int, lts timestamp, lv string")
    r = spark.createDataFrame(right, "key int, rid int, rts timestamp, rv string")
    got = sorted(x["rv"] for x in interval_pairs(l, r, "key", "lts", "rts", 30).collect())
    assert got == ["r0", "r1"]


def test_full_interval_join_matches_brute_force(spark):
    left, right = _side(1, 60, "l"), _side(2, 50, "r")
    l = spark.createDataFrame(left, "key int, lid int, lts timestamp, lv string")
    r = spark.createDataFrame(right, "key int, rid int, rts timestamp, rv string")
    got = sorted((x["lv"], x["rv"]) for x in interval_join(l, r, "key", "lts", "rts", 50, "full", "lid", "rid").collect())
    want, lm, rm = [], set(), set()
    for a in left:
        for b in right:
            if a[0] == b[0] and abs((b[2] - a[2]).total_seconds()) <= 50:
                want.append((a[3], b[3]))
                lm.add(a[1])
                rm.add(b[1])
    want += [(a[3], None) for a in left if a[1] not in lm] + [(None, b[3]) for b in right if b[1] not in rm]
    def key(t):
        return (t[0] or "", t[1] or "")
    assert sorted(got, key=key) == sorted(want, key=key)
    plan = interval_join(l, r, "key", "lts", "rts", 50, "full", "lid", "rid")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_streamed_join_compares_only_rows_of_nearby_times(spark, scratch):
    # One key over a long time: far more rows under it than ever lie within the bounds.
    spark.range(2000).select("id", F.timestamp_seconds(F.col("id") * 20 + 1000).alias("at")).coalesce(1).write.parquet(f"{scratch}/in")

    def side(name):
        rows = spark.readStream.schema("id long, at timestamp").parquet(f"{scratch}/in").withWatermark("at", "1 minute")
        return rows.select(F.lit(7).alias(f"{name}_key"), F.col("id").alias(name), F.col("at").alias(f"{name}_at"))

    met = {(a, b) for a in range(2000) for b in range(max(a - 1, 0), min(a + 3, 2000)) if (a + b) % 3 == 0}
    for how in ("inner", "left_outer", "right_outer"):
        joined = stream_interval_join(side("l"), side("r"), "l_key", "r_key", "l_at", "r_at", (-20, 40), how, (F.col("l") + F.col("r")) % 3 == 0)
        query = jobs.run_to_files(joined, f"{scratch}/{how}", f"{scratch}/{how}-checkpoint")
        keys = re.search(r"StreamingSymmetricHashJoin \[(.*?)\]", query._jsq.explainInternal(False))[1]
        assert "__left" in keys
        rows = [(x["l"], x["r"]) for x in spark.read.parquet(f"{scratch}/{how}").collect()]
        assert len(rows) == len(set(rows)) and {x for x in rows if None not in x} == met


def test_asof_team_name(spark, scratch):
    import json
    import os

    from keelson.plans import changes

    # Made-up change log for the test: team 1 renamed, then deleted; a member event at
    # the same time as the rename sees the new name.
    def env(table, op, before, after, ts):
        return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts,
                           "source": {"table": table}})
    rows = [
        ("dbserver1.mydb.Team", 0, 0, '{"id":1}', env("Team", "c", None, {"id": 1, "name": "A"}, 100)),
        ("dbserver1.mydb.Member", 0, 0, '{"id":7}', env("Member", "c", None, {"id": 7, "firstName": "x", "lastName": "y", "teamId": 1}, 150)),
        ("dbserver1.mydb.Team", 0, 1, '{"id":1}', env("Team", "u", {"id": 1, "name": "A"}, {"id": 1, "name": "B"}, 200)),
        ("dbserver1.mydb.Member", 0, 1, '{"id":7}', env("Member", "u", {"id": 7}, {"id": 7, "firstName": "x", "lastName": "y", "teamId": 1}, 200)),
        ("dbserver1.mydb.Team", 0, 2, '{"id":1}', env("Team", "d", {"id": 1, "name": "B"}, None, 300)),
        ("dbserver1.mydb.Member", 0, 2, '{"id":7}', env("Member", "u", {"id": 7}, {"id": 7, "firstName": "x", "lastName": "y", "teamId": 1}, 301)),
        ("dbserver1.mydb.Member", 0, 3, '{"id":8}', env("Member", "c", None, {"id": 8, "teamId": 2}, 50)),
        ("dbserver1.mydb.Member", 0, 4, '{"id":7}', env("Member", "d", {"id": 7}, None, 400)),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, k string, v string").select(
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"),
        F.col("k").cast("binary").alias("key"), F.col("v").cast("binary").alias("value"))
    df.write.parquet(os.path.join(scratch, "change_log.parquet"))
    got = {r["offset"]: r["team_name"] for r in changes.member_team_asof_join(spark, scratch).collect()}
    assert got == {0: "A", 1: "B", 2: None, 3: None}
