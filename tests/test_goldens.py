"""Known answers: the change-diff lines, the even-sum stream, the per-name statistics,
the nested-field count and the first-token rule."""

import json

from pyspark.sql import Window, functions as F

from keelson.functions.text import first_token
from keelson.operators import aggregates, cdc
from keelson.operators.timeseries import threshold_alert
from keelson.operators.transforms import filter_predicate

SOURCE = {"table": "Team"}


def _lines(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value_text string")
    out = cdc.diff_lines(cdc.parse_envelopes(df)).select("offset", "line").collect()
    return {r["offset"]: r["line"] for r in out}


def test_update_delete_insert_lines(spark):
    old, new = {"id": 5, "name": "Red kites"}, {"id": 5, "name": "Grey herons"}
    events = [{"before": old, "after": new, "op": "u", "ts_ms": 1000}, {"before": new, "after": None, "op": "d", "ts_ms": 2001},
              {"before": None, "after": {"id": 6, "name": "Barn owls"}, "op": "c", "ts_ms": 3002}]
    got = _lines(spark, [json.dumps(e | {"source": SOURCE}) for e in events])
    assert got == {0: "cdc,table=Team,operation=update,id=5,name=updated nbChanges=1,found=1 1000000000",
                   1: "cdc,table=Team,operation=delete,id=5 found=1 2001000000",
                   2: "cdc,table=Team,operation=insert,id=6 found=1 3002000000"}


def test_diff_line_edge_cases(spark):
    base = {"source": SOURCE, "ts_ms": 5}
    same = dict(base, op="u", before={"id": 1, "name": "a"}, after={"id": 1, "name": "a"})
    missing_col = dict(base, op="u", before={"id": 2, "name": "a", "x": 1}, after={"id": 2, "name": "a"})
    text_vs_number = dict(base, op="u", before={"id": 3, "n": 1, "z": None}, after={"id": 3, "n": "1", "z": "null"})
    order = dict(base, op="u", before={"b": 1, "a": 1, "id": 4}, after={"id": 4, "a": 2, "b": 2})
    other_op = dict(base, op="r", before=None, after={"name": "no id"})
    no_before_key = {"source": SOURCE, "ts_ms": 5, "op": "c", "after": {"id": 9}}
    wrapped = {"schema": {"type": "struct"}, "payload": dict(base, op="c", before=None, after={"id": 10})}
    values = [json.dumps(v) for v in (same, missing_col, text_vs_number, order, other_op, no_before_key, wrapped)]
    # Made-up damaged inputs for the test: a truncated envelope and both tombstone forms.
    values += ['{"before": {"id": 1', None, '{"schema":null,"payload":null}']
    got = _lines(spark, values)
    assert got[0] == "cdc,table=Team,operation=update,id=1 nbChanges=0,found=1 5000000"
    assert got[1] == "cdc,table=Team,operation=update,id=2,x=updated nbChanges=1,found=1 5000000"
    assert got[2] == "cdc,table=Team,operation=update,id=3 nbChanges=0,found=1 5000000"
    assert got[3] == "cdc,table=Team,operation=update,id=4,b=updated,a=updated nbChanges=2,found=1 5000000"
    assert got[4] == "cdc,table=Team,operation=insert found=1 5000000"
    assert 5 not in got
    assert got[6] == "cdc,table=Team,operation=insert,id=10 found=1 5000000"
    assert not ({7, 8, 9} & set(got))


def test_even_sum_is_thirty(spark):
    df = spark.createDataFrame([(None, i) for i in range(1, 11)], "key int, value int")
    evens = filter_predicate(df, F.col("value") % 2 == 0).withColumn("key", F.lit(1))
    assert aggregates.reduce_by_key(evens, "key", F.sum("value").alias("s")).collect()[0]["s"] == 30
    evens = evens.withColumn("seq", F.col("value"))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    running = [r["r"] for r in evens.select(F.sum("value").over(w).alias("r")).orderBy("r").collect()]
    assert running == [2, 6, 12, 20, 30]


def test_statistics_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 4), ("a", 12), ("b", 7), ("c", None)], "name string, age long")
    got = {r["name"]: tuple(r)[1:] for r in aggregates.group_stats(df, "name", "age").collect()}
    assert got == {"a": (6, 19, 3, 12, 3), "b": (7, 7, 1, 7, 7), "c": (None, None, 0, None, None)}


def test_running_statistics_after_each_record(spark):
    df = spark.createDataFrame([("k", 1, 20), ("k", 2, 31), ("k", 3, 4)], "name string, seq long, age long")
    # The chunk puts every record in a run of its own.
    out = aggregates.running_group_stats(df, "name", "age", ["seq"], F.col("seq"))
    got = [tuple(r) for r in out.orderBy("seq").select("average", "sum_age", "n", "max_age", "min_age").collect()]
    assert got == [(20, 20, 1, 20, 20), (25, 51, 2, 31, 20), (18, 55, 3, 31, 4)]


def test_nested_field_count(spark):
    df = spark.createDataFrame([("one", '{"subField": 1}'), ("one", '{"subField": 2}'), ("two", '{"subField": 3}'),
                                ("two", '{"other": 1}')], "name string, obj string")
    got = {r["name"]: r["c"] for r in df.groupBy("name").agg(
        F.count(F.get_json_object("obj", "$.subField")).alias("c")).collect()}
    assert got == {"one": 2, "two": 1}


def test_first_token(spark):
    df = spark.createDataFrame([("cpu,host=a x=1",), (",x",), (" y",), ("abc",), ("\n",), ("",)], "v string")
    assert [r["t"] for r in df.select(first_token(F.col("v")).alias("t")).collect()] == ["cpu", "", "", "abc", "\n", ""]


def test_alert_times_need_not_be_whole_minutes(spark):
    means = spark.sql("select timestamp'2026-03-02 00:01:00' as bucket_start, 12.0D as value")
    got = threshold_alert(means, "2026-03-02T00:00:30", "2026-03-02T00:07:30", 60, 300, 10.0).orderBy("eval_time")
    assert [r["state"] for r in got.collect()] == ["no_data"] + ["alerting"] * 5 + ["no_data"] * 2
