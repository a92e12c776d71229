"""Round trips and laws: encode/decode, points/lines, capture/unwrap, compaction,
idempotent apply, and resumable polling."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from keelson.operators import actions, cdc
from keelson.plans import changes, entities, metrics, tables
from keelson.sources import json_codec, metric_lines, polling
from tests.compare import norm


def test_member_encode_then_decode(spark, odd):
    enc = tables.member_json_encode(spark, odd)
    fields = [("id", "bigint"), ("firstName", "string"), ("lastName", "string"), ("gender", "string"),
              ("phone", "string"), ("maritalStatus", "string"), ("teamId", "bigint"), ("age", "int"),
              ("role", "string"), ("last_modified", "bigint")]
    rows, bad = json_codec.decode_json(enc, "value", fields)
    assert bad.count() == 0
    back = rows.select(*[n for n, _ in fields])
    src = spark.read.parquet(os.path.join(odd, "member_rows.parquet")).withColumn(
        "last_modified", F.unix_millis("last_modified"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.select(*[n for n, _ in fields]).collect()))
    keys = [list(json.loads(r["value"]).keys()) for r in enc.limit(5).collect()]
    assert all(k == [n for n, _ in fields] for k in keys)


def test_points_to_lines_and_back(spark, odd):
    pts = metric_lines.points(spark.read.parquet(os.path.join(odd, "metric_lines.parquet")))
    lines = metric_lines.to_lines(pts)
    again = metric_lines.parse_lines(lines, "line", None)
    cols = ["measurement", "tag_entries", "field", "v_double", "v_long", "v_string", "ts_ns"]
    a = sorted(tuple(norm(x) for x in r) for r in pts.select(*cols).collect())
    b = sorted(tuple(norm(x) for x in r) for r in again.select(*cols).collect())
    assert a == b


def test_line_parsing_escapes_and_types(spark):
    # Made-up metric lines for the test, with escapes, quoted commas and a big integer.
    rows = [('m\\ x,t\\,1=a\\ b,k=v f="a, \\"b\\" c",i=9223372036854775807i,d=1.5,e=-2e3 1000',),
            ("cpu,host=h usage=1",), ("   ",), ("bad line",), ("m,t=a f=True 5",), ("m,t=a,t=b f=1 5",)]
    df = spark.createDataFrame(rows, "text string").withColumn("timestamp", F.lit(dt.datetime(2026, 3, 2)))
    got = {(r["measurement"], r["field"]): r for r in metric_lines.parse_lines(df, "text").collect()}
    r = got[("m x", "f")]
    assert r["v_string"] == 'a, "b" c' and dict((e["key"], e["value"]) for e in r["tag_entries"]) == {"t,1": "a b", "k": "v"}
    assert got[("m x", "i")]["v_long"] == 9223372036854775807
    assert got[("m x", "e")]["v_double"] == -2000.0 and got[("m x", "d")]["ts_ns"] == 1000
    assert got[("cpu", "usage")]["ts_ns"] == int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 10**9
    assert {k[0] for k in got} == {"m x", "cpu"}


def test_compaction_laws(spark, odd):
    log = spark.read.parquet(os.path.join(odd, "change_log.parquet"))
    once = cdc.compact(log)
    twice = cdc.compact(once)
    def rows(d):
        return sorted(tuple(norm(x) for x in r) for r in d.collect())

    def latest(d):
        return rows(d.groupBy("topic", "partition", "key").agg(F.max_by("value", "offset").alias("v")))

    assert rows(once) == rows(twice)
    assert latest(once) == latest(log)


def test_capture_unwrap_gives_final_table(spark, odd):
    ev = changes.entity_change_capture(spark, odd)
    final = {(r["topic"], r["id"]): r["value"] for r in entities.latest_entity_by_key(spark, odd).collect()}
    last = {}
    for r in ev.orderBy("offset", "tombstone").collect():
        if r["tombstone"]:
            last.pop((r["topic"], r["id"]), None)
        elif r["op"] in ("c", "u"):
            last[(r["topic"], r["id"])] = r["after"]
    def canon(v):
        return json.dumps(json.loads(v), sort_keys=True)

    assert ({k: canon(v) for k, v in last.items() if k[1] is not None}
            == {k: canon(v) for k, v in final.items() if k[1] is not None})


def test_apply_actions_is_idempotent(spark, odd):
    prep = tables.prepared_actions(spark, odd)
    once = actions.upsert_batch(None, prep)
    twice = actions.upsert_batch(once, prep)
    half = prep.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    old, new = prep.filter(F.col("timestamp") <= half), prep.filter(F.col("timestamp") > half)
    replayed = actions.upsert_batch(actions.upsert_batch(actions.upsert_batch(None, old), new), old)

    def rows(d):
        return sorted((r["table_name"], r["id"], norm(r["row"])) for r in actions.rows_of(d).collect())

    assert rows(replayed) == rows(once)

    assert rows(once) == rows(twice) == sorted(
        (r["table_name"], r["id"], norm(r["row"])) for r in tables.apply_actions(spark, odd).collect())


def test_poll_union_law(spark, odd):
    table = spark.read.parquet(os.path.join(odd, "member_rows.parquet"))
    c1, now1, now2 = ("2026-03-02T12:00:00", 0), "2026-03-03T12:00:00", "2026-03-05T00:00:00"
    p1 = polling.poll(table, "last_modified", "id", c1, now1)
    c2 = polling.next_cursor(p1, "last_modified", "id", c1)
    p2 = polling.poll(table, "last_modified", "id", c2, now2)
    both = sorted(r["id"] for r in p1.unionByName(p2).collect())
    whole = sorted(r["id"] for r in polling.poll(table, "last_modified", "id", c1, now2).collect())
    assert both == whole and len(set(both)) == len(both)


def test_shares_and_fill_shapes(spark, odd):
    grid = metrics.fill_linear_buckets(spark, odd)
    per = grid.groupBy("container_name").count().collect()
    assert all(r["count"] == 3 * 24 * 60 for r in per)
    s = metrics.current_share(spark, odd).agg(F.sum("share")).collect()[0][0]
    assert s is None or abs(s - 1.0) < 1e-9
