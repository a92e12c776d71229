"""However long a log is, the share of one task stays the same, and so do the results."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keelson.functions import plan
from keelson.plans import metrics
from keelson.sources import logs, stores
from tests.compare import rows_of_spark, same_multiset


@pytest.fixture()
def small_parts(monkeypatch):
    return lambda: monkeypatch.setattr(plan, "ROWS_PER_PART", 100)


def _largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lines_are_written_back_without_taking_their_points_apart(spark, odd, small_parts):
    want = rows_of_spark(metrics.points_to_metric_lines(spark, odd))
    small_parts()
    got = metrics.points_to_metric_lines(spark, odd)
    assert same_multiset(rows_of_spark(got), want) and _largest_part(got) < 250
    assert "Generate" not in got._jdf.queryExecution().executedPlan().toString()


def test_containers_are_counted_from_parts_of_bounded_size(spark, odd, small_parts):
    want = rows_of_spark(metrics.approx_distinct_containers(spark, odd))
    small_parts()
    assert same_multiset(rows_of_spark(metrics.approx_distinct_containers(spark, odd)), want)
    assert _largest_part(metrics.stored_lines(spark, odd)) < 250


def test_points_are_stored_without_sorting_a_task_by_folder(spark, odd, scratch, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    start = DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda self, *a, **k: seen.append(spark.conf.get(setting)) or start(self, *a, **k))
    before = spark.conf.get(setting)
    metrics.metric_point_store(spark, odd, os.path.join(scratch, "store"))
    assert seen == ["100"] and spark.conf.get(setting) == before


def test_replays_are_dropped_in_parts_of_bounded_size(spark, odd, small_parts):
    log = metrics.metric_log(spark, odd)
    want = rows_of_spark(log.dropDuplicates(logs.RECORD_ID))
    small_parts()
    got = logs.distinct_records(log)
    assert same_multiset(rows_of_spark(got), want) and _largest_part(got) < 250


def test_hours_are_rolled_up_in_parts_of_bounded_size(spark, odd, scratch, small_parts, monkeypatch):
    want, parts = rows_of_spark(metrics.metric_rollup_store(spark, odd, os.path.join(scratch, "one"))), []

    def noted(*args):
        parts.append(plan.in_even_parts(*args))
        return parts[-1]

    small_parts()
    monkeypatch.setattr(stores, "in_even_parts", noted)
    assert same_multiset(rows_of_spark(metrics.metric_rollup_store(spark, odd, os.path.join(scratch, "two"))), want)
    assert [p.rdd.getNumPartitions() > 50 for p in parts] == [True]
