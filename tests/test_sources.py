"""Frame routing of registry-framed values, JSON rows to points, stored positions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from keelson.sources import avro_frames, logs, metric_lines


def test_frames_route_by_schema_id(spark):
    # Made-up framed values for the test: two schema ids, one unframed value, one null.
    rows = [(bytes([0, 0, 0, 0, 7]) + b"body1",), (bytes([0, 0, 0, 1, 2]) + b"b2",), (b"plain",), (None,)]
    df = avro_frames.with_frames(spark.createDataFrame(rows, "value binary"))
    got = [(r["framed"], r["schema_id"], bytes(r["avro_body"]) if r["avro_body"] is not None else None)
           for r in df.collect()]
    assert got[0] == (True, 7, b"body1") and got[1] == (True, 258, b"b2")
    assert got[2] == got[3] == (False, None, None)


def test_json_rows_to_points(spark):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([('{"OPERATION": "NEW_TEAM", "COUNT": 3, "RATE": 0.5, "NOTE": "x"}', t)],
                               "j string, ts timestamp")
    pts = {r["field"]: r for r in metric_lines.json_to_points(df, "j", "kafka", ["operation"], "ts", "_ksql").collect()}
    assert set(pts) == {"COUNT", "RATE"}
    assert pts["COUNT"]["v_long"] == 3 and pts["RATE"]["v_double"] == 0.5
    assert pts["COUNT"]["tags"] == {"OPERATION": "NEW_TEAM"} and pts["COUNT"]["measurement"] == "kafka_ksql"


def test_log_head_skips_many_copies(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [("telegraf", 0, 0, t, None, b"first")] * 30 + [("telegraf", p, o, t, None, b"x")
                                                           for o in range(1, 8) for p in (0, 1)]
    log = spark.createDataFrame(rows, logs.LOG_SCHEMA)
    head = logs.log_head(log, 10).collect()
    assert [(r["offset"], r["partition"], r["rank"]) for r in head] == (
        [(0, 0, 1)] + [(o, p, 2 * o + p) for o in range(1, 5) for p in (0, 1)] + [(5, 0, 10)])


def test_decode_fails_or_quarantines_invalid_values(spark):
    import pytest

    from keelson.sources.json_codec import MEMBER_FIELDS, InvalidRecordError, decode_json

    # Made-up member values for the test: one valid, one truncated, one tombstone, one array.
    rows = [(0, '{"id": 7, "lastname": " Kä ", "age": "7"}'), (1, '{"id": 8, "firstname": "Bew'), (2, None), (3, "[1]")]
    df = spark.createDataFrame(rows, "offset long, value_text string")
    good, bad = decode_json(df, "value_text", MEMBER_FIELDS, "skip")
    got = {r["offset"]: r for r in good.collect()}
    assert set(got) == {0, 2} and got[2]["tombstone"] and got[0]["lastname"] == " Kä " and got[0]["age"] is None
    assert sorted(r["offset"] for r in bad.collect()) == [1, 3]
    with pytest.raises(InvalidRecordError):
        decode_json(df, "value_text", MEMBER_FIELDS, "fail")


def test_avro_values_survive_decoding_and_encoding(spark, odd):
    from keelson.plans import changes

    schemas = avro_frames.schemas_by_id(spark.read.parquet(f"{odd}/avro_schemas.parquet"))
    log = avro_frames.with_frames(spark.read.parquet(f"{odd}/avro_log.parquet"))
    text = log.withColumn("json", avro_frames.decoded(schemas)("schema_id", "avro_body")).filter("json is not null")
    again = text.select("value", avro_frames.encoded(schemas)("schema_id", "json").alias("again"))
    assert again.count() > 0 and again.filter("not value <=> again").count() == 0
    rows, bad = changes.avro_log_decode(spark, odd), changes.avro_quarantine(spark, odd)
    assert rows.count() + bad.count() == logs.distinct_records(log).count()
    assert rows.filter("not tombstone and (id is null or name is null or last_modified is null)").count() == 0


def test_avro_values_that_do_not_fit_give_nothing(spark):
    # Made-up values for the test: a whole record, a truncated one, one with a byte too many, an unknown schema.
    schema = '{"type":"record","name":"r","fields":[{"name":"n","type":"long"},{"name":"t","type":["null","string"]}]}'
    whole = bytes([5, 2, 4]) + b"ab"
    df = spark.createDataFrame([(1, whole), (1, whole[:-1]), (1, whole + b"x"), (2, whole), (None, None)], "i long, b binary")
    assert [r[0] for r in df.select(avro_frames.decoded({1: schema})("i", "b")).collect()] == ['{"n": -3, "t": "ab"}'] + [None] * 4
