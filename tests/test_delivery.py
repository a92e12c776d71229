"""What jobs write can be read back: the result as a table, and every record on its log."""

import os

import pytest
from pyspark.sql import functions as F

from keelson.plans import changes, delivery, entities, metrics, streams, tables
from keelson.sources import appends, logs, metric_lines, stores
from tests.compare import rows_of_spark, same_multiset

JOBS = {
    delivery.partition_prefixed_copy: metrics.partition_prefixed_copy,
    delivery.first_token_window_count: metrics.first_token_window_count,
    delivery.length_branch: metrics.length_branch,
    delivery.points_to_metric_lines: metrics.points_to_metric_lines,
    delivery.member_json_encode: tables.member_json_encode,
    delivery.action_fanout_logs: entities.action_fanout_logs,
    delivery.change_activity: tables.change_activity,
    delivery.entity_change_capture: changes.entity_change_capture,
    delivery.member_team_asof_join: changes.member_team_asof_join,
    delivery.member_team_enrichment: entities.member_team_enrichment,
}
TABLES = {
    delivery.jmx_point_collection: metrics.jmx_point_collection,
    delivery.container_log_store: tables.container_log_store,
    delivery.change_log_compact: changes.change_log_compact,
    delivery.unwrapped_change_table: changes.unwrapped_change_table,
    delivery.action_window_points: entities.action_window_points,
    delivery.apply_actions: tables.apply_actions,
    delivery.member_table_poll: tables.member_table_poll,
}


@pytest.mark.parametrize("job", [*JOBS, *TABLES], ids=lambda f: f.__name__)
def test_written_rows_equal_the_result(spark, odd, scratch, job):
    out = os.path.join(scratch, "out")
    rows = rows_of_spark(job(spark, odd, out))
    assert rows and same_multiset(rows, rows_of_spark((JOBS | TABLES)[job](spark, odd)))
    if job in JOBS:
        assert logs.read_log(spark, f"{out}/logs").count() == len(rows)


def test_records_keep_key_and_value(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    delivery.length_branch(spark, odd, out)
    sent = logs.read_log(spark, f"{out}/logs").select(F.col("topic").alias("branch"), "key", "value")
    want = metrics.length_branches(metrics.metric_records(spark, odd)).select("branch", "key", "value")
    assert same_multiset(rows_of_spark(sent), rows_of_spark(want))


def test_snapshot_goes_to_the_change_topic(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    rows = delivery.table_snapshot_events(spark, odd, out)
    sent = logs.read_log(spark, f"{out}/logs")
    assert sent.count() == rows.count() == spark.read.parquet(f"{odd}/member_rows.parquet").count()
    value = sent.select(F.col("value").cast("string").alias("v")).select(
        F.get_json_object("v", "$.op").alias("op"), F.get_json_object("v", "$.source.snapshot").alias("s"))
    assert {tuple(r) for r in value.distinct().collect()} == {("c", "true")}


def test_unwrapped_log_has_one_tombstone_per_delete(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    delivery.unwrapped_change_table(spark, odd, out)
    deletes = changes.envelope_decode(spark, odd).filter("op = 'd'").count()
    assert logs.read_log(spark, f"{out}/logs").filter("value is null").count() == deletes


def test_second_poll_resumes(spark, odd, scratch):
    out = os.path.join(scratch, "out")
    first = delivery.member_table_poll(spark, odd, out, now="2026-03-04T00:00:00").count()
    second = delivery.member_table_poll(spark, odd, out).count()
    assert first + second == tables.member_table_poll(spark, odd).count()
    assert logs.read_log(spark, f"{out}/logs").count() == first + second


def test_replayed_batches_change_no_table(spark, odd, scratch):
    actions = tables.prepared_actions(spark, odd)
    halves = [actions.filter("seq % 2 = 0"), actions.filter("seq % 2 = 1")]
    store = os.path.join(scratch, "tables")
    for batch in (*halves, halves[0]):
        rows = delivery.apply_batch(spark, batch, store)
    assert same_multiset(rows_of_spark(rows), rows_of_spark(tables.apply_actions(spark, odd)))


def test_small_batch_rewrites_only_its_places(spark, odd, scratch):
    actions = tables.prepared_actions(spark, odd)
    store = os.path.join(scratch, "tables")
    delivery.apply_batch(spark, actions, store, places=8)
    _, before = appends.state_of(spark, store)
    last = actions.orderBy(F.desc("seq")).limit(1)
    rows = delivery.apply_batch(spark, last, store)
    _, after = appends.state_of(spark, store)
    assert after["places"] == 8 and sorted(after["held"]) == sorted(before["held"])
    assert [n for n in after["held"].values() if n == 2] == [2]
    assert same_multiset(rows_of_spark(rows), rows_of_spark(tables.apply_actions(spark, odd)))
    delivery.apply_batch(spark, actions.limit(0), store)
    assert appends.state_of(spark, store)[0] == 2


def test_running_token_counts_equal_batch(spark, odd):
    assert same_multiset(rows_of_spark(streams.first_token_count(spark, odd)), rows_of_spark(metrics.first_token_count(spark, odd)))


def test_crowded_moment_is_numbered_in_runs(spark, odd):
    from keelson.operators import actions as act
    from keelson.plans.vocab import CLASSES

    # All actions at one moment, in runs of 50.
    log = entities.topic_records(spark, odd, [entities.ACTION_TOPIC]).withColumn("timestamp", F.lit("2026-03-02").cast("timestamp"))
    seen = [act.prepare(log, CLASSES, entities.DELETE_OPERATIONS, rows=n).select("partition", "offset", "seq") for n in (50, 10**6)]
    assert same_multiset(*map(rows_of_spark, seen))


def test_rollups_follow_late_points_in_any_order(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/metric_lines.parquet")
    folder, store = os.path.join(scratch, "log"), os.path.join(scratch, "store")
    for part in (F.col("offset") % 2 == 1, F.col("offset") % 2 == 0):
        log.filter(part).coalesce(1).write.mode("append").parquet(f"{folder}/metric_lines.parquet")
        got = metrics.metric_rollup_store(spark, folder, store)
    assert same_multiset(rows_of_spark(got), rows_of_spark(metrics.metric_rollup_store(spark, odd)))
    points = stores.read_points(spark, store)
    assert got.agg(F.sum("n")).first()[0] == points.filter("v_string is null").count()


def test_row_history_ends_in_the_current_tables(spark, odd):
    history = changes.table_row_history(spark, odd)
    current = history.filter("is_current").select("table_name", "id", "row")
    assert same_multiset(rows_of_spark(current), rows_of_spark(changes.unwrapped_change_table(spark, odd).drop("ts_ms")))
    assert history.count() == history.select("table_name", "id", "version").distinct().count()


def test_audit_names_drifted_fields(spark, odd, monkeypatch):
    # Made-up rows for the test: one drifted field, one missing row on each side, null against missing.
    log = spark.createDataFrame([("Team", 1, '{"id":1,"name":"a"}'), ("Team", 2, '{"id":2,"x":null}'), ("Team", 3, "{}")],
                                "topic string, id long, value string")
    rows = spark.createDataFrame([("Team", 1, {"id": "1", "name": "A"}), ("Team", 2, {"id": "2"}), ("Team", 4, {"id": "4"})],
                                 "table_name string, id long, row map<string,string>")
    monkeypatch.setattr(tables, "latest_entity_by_key", lambda *_: log)
    monkeypatch.setattr(tables, "apply_actions", lambda *_: rows)
    got = {r["id"]: (r["status"], r["fields"]) for r in tables.entity_sync_audit(spark, odd).collect()}
    assert got == {1: ("different", ["name"]), 2: ("same", []), 3: ("only_log", []), 4: ("only_table", [])}


def test_health_timeline_counts_every_document(spark, odd):
    got = metrics.container_health_timeline(spark, odd)
    docs = tables.container_log_store(spark, odd).filter("container_image is not null").count()
    assert got.agg(F.sum("logs")).first()[0] == docs
    assert got.count() == got.select("container_image", "bucket_start").distinct().count()


def test_stored_lines_keep_their_tags_once_and_are_moved_once(spark, scratch):
    # Made-up metric lines for the test: three fields, one of them sent again later and one named twice.
    rows = [(0, "m,a=1 x=1,y=2i,z=3 5"), (1, "m,a=1 y=4i 5"), (1, "m,a=1 y=4i 5"), (2, "m,a=2 x=1,x=7 5")]
    log = spark.createDataFrame(rows, "offset long, value string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.timestamp_seconds("offset").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    log.coalesce(1).write.parquet(f"{scratch}/data/metric_lines.parquet")
    store = f"{scratch}/store"
    points = metrics.metric_point_store(spark, f"{scratch}/data", store)
    got = sorted((r["tags"]["a"], r["field"], r["v_double"], r["v_long"]) for r in points.collect())
    assert got == [("1", "x", 1.0, None), ("1", "y", None, 4), ("1", "z", 3.0, None), ("2", "x", 7.0, None)]
    assert spark.read.schema(stores.POINTS_SCHEMA).parquet(f"{store}/lines").count() == len(rows)
    plan = metric_lines.to_lines(stores.read_points(spark, store))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
