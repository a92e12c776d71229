"""Written logs read like any other, and a stop at any point neither repeats nor skips records."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from keelson import files
from keelson.plans import delivery
from keelson.sources import appends, logs
from keelson.streaming import jobs
from tests.compare import rows_of_spark, same_multiset

ROWS = "topic string, k string, v string, n int"


def _records(spark, rows, partitions=3):
    df = spark.createDataFrame(rows, ROWS)
    return logs.keyed_records(df, F.col("topic"), F.col("k"), F.col("v"), ["n"], partitions=partitions)


def _by_partition(df):
    found = {}
    for r in df.collect():
        found.setdefault((r["topic"], r["partition"]), []).append((r["offset"], r["key"], r["value"]))
    return {k: sorted(v) for k, v in found.items()}


@pytest.fixture()
def stopped(monkeypatch):
    """Makes the next append fail just before it counts."""
    def arm():
        def stop(*_):
            monkeypatch.undo()
            raise InterruptedError
        monkeypatch.setattr(files, "publish", stop)
    return arm


def test_offsets_are_dense_follow_the_order_and_go_on(spark, scratch):
    rows = [("t" if i % 4 else "u", f"k{i % 5}" if i % 3 else None, None if i % 7 == 0 else f"v{i}", i) for i in range(200)]
    log = os.path.join(scratch, "log")
    for part in (rows[:120], [], rows[120:]):
        logs.log_write(_records(spark, part), log)
    got = _by_partition(logs.read_log(spark, log))
    order = {(t, k and k.encode(), v and v.encode()): n for t, k, v, n in rows if v}
    for (topic, _), records in got.items():
        assert [r[0] for r in records] == list(range(len(records)))
        places = [order[topic, k, v] for _, k, v in records if v]
        assert places == sorted(places)
    assert sum(map(len, got.values())) == 200
    where = {}
    for (topic, p), records in got.items():
        for _, k, _ in records:
            where.setdefault((topic, k), set()).add(p)
    assert all(len(p) == 1 for (_, k), p in where.items() if k) and len(where["t", None]) > 1


def test_a_stopped_append_leaves_nothing_and_a_repeated_batch_counts_once(spark, scratch, stopped):
    log = os.path.join(scratch, "log")
    first, second = _records(spark, [("t", "a", "1", 1)]), _records(spark, [("t", "a", "2", 2)])
    logs.log_write(first, log, "job", 1)
    stopped()
    with pytest.raises(InterruptedError):
        logs.log_write(second, log, "job", 2)
    assert logs.read_log(spark, log).count() == 1
    for batch_id, batch in ((1, first), (2, second), (2, second)):
        logs.log_write(batch, log, "job", batch_id)
    assert [(r["offset"], bytes(r["value"])) for r in logs.read_log(spark, log).orderBy("offset").collect()] == [(0, b"1"), (1, b"2")]


def test_the_later_of_two_writers_continues_after_the_other(spark, scratch):
    log, seen = os.path.join(scratch, "log"), []

    def write(staged, state):
        seen.append(state)
        spark.range(1).write.parquet(staged)
        if len(seen) == 1:  # another writer is faster
            appends.append(spark, log, lambda path, _: spark.range(1).write.parquet(path) or {"by": "other"})
        return {"by": "this"}

    assert appends.append(spark, log, write) == 2 and seen == [{}, {"by": "other"}]
    assert appends.state_of(spark, log) == (2, {"by": "this"})


def test_repartitioned_log_reads_like_the_old_one(spark, odd, scratch):
    out = os.path.join(scratch, "new")
    got = delivery.log_repartition(spark, odd, out)
    old = logs.distinct_records(spark.read.parquet(f"{odd}/producer_log.parquet"))
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    back = got.select("topic", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"), *columns[3:])
    assert same_multiset(rows_of_spark(back), rows_of_spark(old.select(columns)))
    lists = got.groupBy("topic", "partition").agg(F.count("*").alias("n"), F.max("offset").alias("last"), F.countDistinct("offset").alias("d"))
    assert lists.filter("last <> n - 1 or d <> n or partition not between 0 and 9").isEmpty()
    by_old = {}
    for r in got.orderBy("old_offset").collect():
        by_old.setdefault((r["topic"], r["partition"], r["old_partition"]), []).append(r["offset"])
    assert all(x == sorted(x) for x in by_old.values())
    # The stream reader sees the same records, and those appended while it was away.
    copy, checkpoint = os.path.join(scratch, "copy"), os.path.join(scratch, "checkpoint")
    for _ in range(2):
        jobs.run_to_files(jobs.log_stream(spark, out), copy, checkpoint)
        assert same_multiset(rows_of_spark(spark.read.parquet(copy).select(columns)), rows_of_spark(logs.log_scan(logs.read_log(spark, out))))
        logs.log_write(_records(spark, [("Team", "1", None, 1)]), out)


def test_scan_goes_on_from_stored_positions(spark, odd, scratch, stopped):
    table, store = f"{odd}/metric_lines.parquet", os.path.join(scratch, "scan")
    log = spark.read.parquet(table)
    start = {("telegraf", 0): 20}
    first = logs.scan_new_records(log.filter("offset < 50"), store, start)
    assert first.filter("partition = 0").agg(F.min("offset")).first()[0] == 20
    stopped()
    with pytest.raises(InterruptedError):
        logs.scan_new_records(log, store)
    rest = logs.scan_new_records(log, store)
    assert same_multiset(rows_of_spark(first.union(rest)), rows_of_spark(logs.log_scan(log, positions=start)))
    assert logs.scan_new_records(log, store).count() == 0


def _archived(out):
    found = {}
    for path in glob.glob(os.path.join(out, "append=*", "topic=*", "partition=*", "*.txt")):
        found.setdefault(tuple(path.split(os.sep)[-3:-1]), []).append(open(path, encoding="utf-8").read().splitlines())
    return found
