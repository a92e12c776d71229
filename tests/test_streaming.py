"""Streaming jobs equal their batch form and resume from their checkpoint."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from keelson import files
from keelson.plans import changes, entities, metrics, streams
from keelson.sources import appends, logs
from keelson.streaming import ledger
from tests.compare import norm


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def test_stream_table_equals_batch(spark, odd, scratch):
    live = streams.member_stats_stream(spark, odd, os.path.join(scratch, "stats"))
    assert _rows(live) == _rows(entities.member_stats_table(spark, odd))


def test_derived_stream_resumes_without_repeats(spark, odd, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    shutil.copy(os.path.join(odd, "producer_log.parquet"), os.path.join(data, "producer_log.parquet"))
    work = os.path.join(scratch, "adult")
    first = streams.adult_member_stream(spark, data, work).count()
    again = streams.adult_member_stream(spark, data, work)
    assert again.count() == first == entities.adult_member_stream(spark, odd).count()


def test_action_counts_restart_does_not_double_count(spark, odd, scratch):
    work = os.path.join(scratch, "counts")
    a = _rows(streams.streaming_action_counts(spark, odd, work))
    b = _rows(streams.streaming_action_counts(spark, odd, work))
    assert a == b
    exact = {(r["tag_value"], r["window_start"]): r["count"]
             for r in entities.action_window_points(spark, odd).filter("tag_key = 'OPERATION'").collect()}
    got = {(r[0], r[1]): r[2] for r in a}
    assert all(got[k] <= exact[k] for k in got)
    assert sum(got.values()) >= 0.9 * sum(exact.values())


def test_diff_lines_stream_equals_batch_and_resumes(spark, odd, scratch):
    work = os.path.join(scratch, "lines")
    first = _rows(streams.change_diff_lines_stream(spark, odd, work))
    again = _rows(streams.change_diff_lines_stream(spark, odd, work))
    assert first == again == _rows(changes.change_diff_lines(spark, odd))


def _arrivals(spark, odd, name, folder, parts=3):
    """Adds the log to a folder table part by part, newest first, with some records in two parts."""
    log = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    cuts = log.agg(F.percentile_approx(F.unix_micros("timestamp"), [i / parts for i in range(1, parts)])).first()[0]
    for low, high in reversed(list(zip([0, *cuts], [*cuts, 2**62]))):
        part = log.filter(F.unix_micros("timestamp").between(low, high) | (F.col("offset") % 10 == 0))
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        yield folder


def test_totals_equal_batch_whatever_the_order_and_replays(spark, odd, scratch):
    work = os.path.join(scratch, "stats")
    for folder in _arrivals(spark, odd, "producer_log", os.path.join(scratch, "data")):
        live = _rows(streams.member_stats_stream(spark, folder, work))
        assert live == _rows(entities.member_stats_table(spark, folder))
    assert live == _rows(entities.member_stats_table(spark, odd))
    # What is remembered of the records is a range per gap, not a row per record.
    members = spark.read.parquet(f"{odd}/producer_log.parquet").filter("topic = 'Member'").select("partition", "offset").distinct()
    runs = members.groupBy("partition").agg(F.max("offset"), F.min("offset"), F.count("*")).count()
    seen = spark.read.parquet(f"{appends.path_of(work, 3)}/_seen")
    assert seen.count() == runs and seen.agg(F.sum(F.col("end") - F.col("start") + 1)).first()[0] == members.count()


def test_a_stop_between_batch_and_checkpoint_counts_once(spark, odd, scratch, monkeypatch):
    work, publish = os.path.join(scratch, "adults"), files.publish

    def then_stop(*args):
        publish(*args)
        raise InterruptedError

    monkeypatch.setattr(files, "publish", then_stop)
    with pytest.raises(Exception):
        streams.adult_member_stream(spark, odd, work)
    monkeypatch.undo()
    assert _rows(streams.adult_member_stream(spark, odd, work)) == _rows(entities.adult_member_stream(spark, odd))


@pytest.mark.parametrize("job, name, batch", [
    (streams.running_member_stats_stream, "producer_log", entities.running_member_stats),
    (streams.member_team_asof_stream, "change_log", changes.member_team_asof_join)])
def test_records_in_time_order_equal_batch(spark, odd, scratch, job, name, batch):
    # Oldest records first, some of them in two parts; those of the last hours wait until the end.
    log = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    half = log.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.6)).first()[0]
    folder, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    seen = []
    for part, final in ((F.unix_micros("timestamp") < half, False), (F.unix_micros("timestamp") >= half - 10**9, True)):
        log.filter(part).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        seen.append(_rows(job(spark, folder, work, final=final)))
    assert seen[1] == _rows(batch(spark, odd)) and 0 < len(seen[0]) < len(seen[1])


def test_joined_stream_equals_batch_after_a_restart(spark, odd, scratch):
    log = spark.read.parquet(os.path.join(odd, "producer_log.parquet")).filter("topic <> 'RandomProducerAction'")
    half = log.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    # Made-up records of a later day, which tell the stream that nothing before them is missing.
    late = spark.createDataFrame([(t, 9, i, b"-1", b'{"id": -1}') for i, t in enumerate(["Member", "Address", "Team"])],
                                 "topic string, partition int, offset long, key binary, value binary")
    late = late.withColumn("timestamp", F.lit("2026-04-01").cast("timestamp")).select(log.columns)
    folder, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    for part in (log.filter(F.unix_micros("timestamp") < half), log.filter(F.unix_micros("timestamp") >= half), late):
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "producer_log.parquet"))
        live = streams.member_team_enrichment_stream(spark, folder, work)
    assert _rows(live.filter("key is null or key <> -1")) == _rows(entities.member_team_enrichment(spark, odd))


def test_actions_pass_while_each_batch_is_counted(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/producer_log.parquet").filter("topic = 'RandomProducerAction'")
    folder, work, want = os.path.join(scratch, "data"), os.path.join(scratch, "work"), []
    for k in (0, 1):
        part = log.filter(F.col("offset") % 2 == k)
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "producer_log.parquet"))
        passed = streams.action_peek_counts(spark, folder, work)
        counts = {r[0] or "other": r[1] for r in part.groupBy(F.get_json_object(F.col("value").cast("string"), "$.operation")).count().collect()}
        want.append({"records": part.count()} | counts)
    assert _rows(passed) == _rows(log)
    assert [{k: n for k, n in c.items() if n} for c in streams.action_counts(spark, work)] == want


def test_flushed_batches_hold_every_record_once(spark, odd, scratch):
    work = os.path.join(scratch, "flushes")
    for folder in _arrivals(spark, odd, "metric_lines", os.path.join(scratch, "data"), 2):
        sizes = streams.flush_batch_sizes(spark, folder, work)
    log = logs.log_scan(spark.read.parquet(f"{odd}/metric_lines.parquet"))
    assert _rows(appends.read(spark, work, logs.LOG_SCHEMA)) == _rows(log)
    assert {r["batch"] for r in sizes.select("batch").distinct().collect()} == {1, 2} and sizes.agg(F.sum("size")).first()[0] == log.count()


def test_fanout_writes_each_output_once(spark, odd, scratch):
    work = os.path.join(scratch, "fanout")
    for folder in _arrivals(spark, odd, "metric_lines", os.path.join(scratch, "data"), 2):
        rows = {r["output"]: r["rows"] for r in streams.metric_log_fanout(spark, folder, work).collect()}
    branches = {r["branch"]: r["count"] for r in metrics.length_branch(spark, odd).groupBy("branch").count().collect()}
    assert rows == branches | {"prefixed": sum(branches.values()), "tokens": metrics.first_token_count(spark, odd).count(),
                               "windows": metrics.first_token_window_count(spark, odd).count()}
    copies = logs.read_log(spark, f"{work}/logs").filter("topic = 'prefixed'").select("key", "value")
    assert _rows(copies) == _rows(metrics.partition_prefixed_copy(spark, odd).select("key", F.col("value").cast("binary")))
    tokens = ledger.read_totals(spark, f"{work}/tokens", ["token"], "token string, count bigint")
    assert _rows(tokens) == _rows(metrics.first_token_count(spark, odd))


def test_streams_read_folder_tables_in_any_order_through_uris(spark, odd, scratch):
    # Newest day first, one file per day.
    log = spark.read.parquet(os.path.join(odd, "producer_log.parquet"))
    days = sorted((r["d"] for r in log.select(F.to_date("timestamp").alias("d")).distinct().collect()), reverse=True)
    table = os.path.join(scratch, "tables", "producer_log.parquet")
    for i, day in enumerate(days):
        log.filter(F.to_date("timestamp") == F.lit(day)).coalesce(1).write.mode("append").parquet(table)
    tables = "file:" + os.path.join(scratch, "tables")

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(streams.adult_member_stream(spark, tables, f"file:{scratch}/adults")) == rows(
        streams.adult_member_stream(spark, odd, f"{scratch}/plain"))
    assert rows(streams.member_stats_stream(spark, tables, f"file:{scratch}/stats")) == rows(
        streams.member_stats_stream(spark, odd, f"{scratch}/plain-stats"))
    assert streams.streaming_action_counts(spark, tables, f"file:{scratch}/counts").count() > 0


def test_text_after_a_json_value_is_invalid(spark):
    from keelson.functions import json as J

    # Deliberately malformed texts.
    texts = ['{"id":1}', ' [1, 2] ', '7', 'null', '"a]b"', '{"id":1} trailing', '{"id":1}{"id":2}', '1, 2', '1] [2', '1] x',
             '1,"w":2', '{"id":1,"id":2}', '', None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse("t").isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in got] == [True] * 5 + [False] * 9
