"""Jobs that hand their result on: as a table, and as keyed records on the logs that others read.

Each job writes into ``out``, a new folder (by default one under the shared checkpoint folder), and
returns its rows as stored there: ``out/table`` holds the result, ``out/logs`` the records by topic.
Records are made from the stored rows, so the work behind them runs once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keelson.functions import json as J
from keelson.operators import actions as act
from keelson.operators import cdc
from keelson.plans import changes, entities, metrics, tables
from keelson.session import work_dir
from keelson.sources import appends, archive, placed_tables, polling
from keelson.sources.json_codec import encode_json
from keelson.sources.logs import (LOG_COLUMNS, distinct_records, forward, keyed_records, log_write, read_log, read_table,
                                  scan_new_records)
from keelson.sources.stores import kept


def _deliver(rows: DataFrame, out: str | None, name: str, records: Callable[[DataFrame], DataFrame] | None = None,
             by: Sequence[str] = ()) -> DataFrame:
    out = out or work_dir(rows.sparkSession, name)
    table = kept(rows, f"{out}/table", by)
    if records:
        log_write(records(table), f"{out}/logs")
    return table


def _row_json(df: DataFrame, *without: str) -> Column:
    return encode_json([F.col(c) for c in df.columns if c not in without])


# ---------------------------------------------------------------- logs as they are

def log_repartition(spark: SparkSession, data_dir: str, out: str | None = None, partitions: int = 10) -> DataFrame:
    """Every producer log over ``partitions`` partitions, as a new log at ``out``, read back from there.

    Records of one key share a partition, and those of one old partition keep their order.  Each
    record also says where it was.
    """
    out = out or work_dir(spark, "repartitioned")
    log = distinct_records(read_table(spark, data_dir, "producer_log"))
    places = [F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset")]
    records = keyed_records(log, F.col("topic"), F.col("key"), F.col("value"), ["offset", "partition"], F.col("timestamp"), partitions, places)
    log_write(records, out)
    columns = ["topic", "old_partition", "old_offset", *LOG_COLUMNS[1:]]
    return read_log(spark, out, "old_partition int, old_offset bigint").select(columns)


def log_scan_from_offsets(spark: SparkSession, data_dir: str, out: str | None = None, start=None) -> DataFrame:
    """The records of the metric log that no earlier call with the same ``out`` returned.

    The first call begins at the committed positions ``start``, and at the earliest record of partitions without one.
    """
    start = {("telegraf", 0): 1000, ("telegraf", 3): 50} if start is None else start
    return scan_new_records(read_table(spark, data_dir, "metric_lines"), out or work_dir(spark, "scan"), start)


def change_log_archive(spark: SparkSession, data_dir: str, out: str | None = None, size: int = 3) -> DataFrame:
    """The change log in JSON-lines files of ``size`` records under ``out``; returns the manifest of all files there."""
    out = out or work_dir(spark, "archive")
    archive.archive(spark, changes.change_records(spark, data_dir, pattern=r"^dbserver1\.mydb\..*"), out, size)
    return archive.read_manifest(spark, out).drop("group_no")


# ---------------------------------------------------------------- metric log

def partition_prefixed_copy(spark: SparkSession, data_dir: str, out: str | None = None, topic: str = "prefixed") -> DataFrame:
    """The metric log with each value prefixed by its partition, copied to ``topic`` under the same keys."""
    return _deliver(metrics.partition_prefixed_copy(spark, data_dir), out, "prefixed-copy",
                    lambda t: keyed_records(t, F.lit(topic), F.col("key"), F.col("value"), ["offset", "partition"]))


def first_token_window_count(spark: SparkSession, data_dir: str, out: str | None = None,
                             topic: str = "token-window-counts") -> DataFrame:
    """Records per first token and 10 s, sent to ``topic`` keyed by token and window."""
    return _deliver(metrics.first_token_window_count(spark, data_dir), out, "token-windows",
                    lambda t: keyed_records(t, F.lit(topic), F.col("window_key"), F.col("count").cast("string"), ["window_start"]))


def length_branch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each metric line on the log of the first branch that its length matches, unchanged."""
    routed = metrics.length_branches(metrics.metric_records(spark, data_dir)).select("partition", "offset", "key", "value", "branch")
    return _deliver(routed, out, "branches",
                    lambda t: keyed_records(t, F.col("branch"), F.col("key"), F.col("value"), ["offset", "partition"])).select("partition", "offset", "branch")


def points_to_metric_lines(spark: SparkSession, data_dir: str, out: str | None = None, topic: str = "metric-lines") -> DataFrame:
    """Stored points as line-protocol text on ``topic``."""
    return _deliver(metrics.points_to_metric_lines(spark, data_dir), out, "metric-lines",
                    lambda t: keyed_records(t, F.lit(topic), F.lit(None), F.col("line")))


def jmx_point_collection(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Points of management-bean readings, stored by measurement and UTC date."""
    points = metrics.jmx_point_collection(spark, data_dir)
    return _deliver(points.withColumn("date", F.to_date("ts")), out, "jmx-points", by=["measurement", "date"]).select(points.columns)


def container_log_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Container log documents, stored by UTC date."""
    docs = tables.container_log_store(spark, data_dir)
    return _deliver(docs.withColumn("date", F.to_date("ts")), out, "container-logs", by=["date"]).select(docs.columns)


# ---------------------------------------------------------------- tables and actions

def member_json_encode(spark: SparkSession, data_dir: str, out: str | None = None, topic: str = "members") -> DataFrame:
    """Member rows as JSON on ``topic``, keyed by id."""
    return _deliver(tables.member_json_encode(spark, data_dir), out, "member-json",
                    lambda t: keyed_records(t, F.lit(topic), F.col("key"), F.col("value")))


def member_table_poll(spark: SparkSession, data_dir: str, out: str | None = None, prefix: str = "mysql-",
                      start=("2026-03-03T12:00:00", 0), now: str = "2026-03-04T12:00:00") -> DataFrame:
    """Member rows that changed since the last poll into ``out``, also sent to the log ``<prefix>Member``.

    The first poll starts at ``start``; rows and the position reached are kept in ``out/polls``.
    """
    out = out or work_dir(spark, "member-poll")
    table, topic = read_table(spark, data_dir, "member_rows"), F.lit(f"{prefix}Member")
    number, _ = polling.poll_new(table, "last_modified", "id", f"{out}/polls", start, now)
    forward(spark, f"{out}/polls", table.schema, f"{out}/logs", "poll", lambda rows: keyed_records(
        rows, topic, F.col("id").cast("string"), polling.row_json(rows), ["last_modified", "id"], F.col("last_modified")))
    return appends.read(spark, f"{out}/polls", table.schema, number)


def action_fanout_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each action on its entity's log and on the audit log; a delete is a tombstone."""
    return _deliver(entities.action_fanout_logs(spark, data_dir), out, "action-logs",
                    lambda t: keyed_records(
        t, F.col("out_topic"), F.col("key"), F.col("value"), ["src_offset", "src_partition"]))


def action_window_points(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Actions per operation and per class in 20 s windows: a table of each, and both as metric points."""
    out = out or work_dir(spark, "action-windows")
    counts = _deliver(entities.action_window_points(spark, data_dir), out, "", by=["tag_key"])
    kept(counts.select("measurement", F.create_map("tag_key", "tag_value").alias("tags"), F.lit("count").alias("field"),
                       F.col("count").alias("v_long"), F.col("window_start").alias("ts"),
                       F.to_date("window_start").alias("date")), f"{out}/points", ["measurement", "date"])
    return counts


def apply_batch(spark: SparkSession, actions: DataFrame, store: str, places: int = 16) -> DataFrame:
    """Applies a batch of prepared actions to the tables kept in ``store`` and returns their rows.

    Only the places that hold a row named in the batch are rewritten (``places`` for each table, see
    :mod:`keelson.sources.placed_tables`).  A batch that comes again changes nothing.
    """
    placed_tables.change(act.batch_state(actions), store, act.STATE, "table_name", ["id"], act.newest, places)
    return act.rows_of(placed_tables.read(spark, store, act.STATE))


def apply_actions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The member, team and address tables after applying every action, kept in ``out``."""
    return apply_batch(spark, tables.prepared_actions(spark, data_dir), out or work_dir(spark, "tables"))


def change_activity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The actions applied to the tables, each row change as an event, and the changes as metric points."""
    out = out or work_dir(spark, "change-activity")
    actions = kept(tables.prepared_actions(spark, data_dir), f"{out}/actions")
    apply_batch(spark, actions, f"{out}/tables")

    def records(events: DataFrame) -> DataFrame:
        event = encode_json([F.substring("operation", 1, 1).alias("op"), "before", "after", F.unix_millis("ts").alias("ts_ms")])
        return keyed_records(events, F.concat(F.lit("changes."), "table_name"), F.col("id").cast("string"), event, ["seq"], F.col("ts"))

    events = _deliver(act.change_events(actions), out, "", records)
    tags = F.create_map(F.lit("table"), "table_name", F.lit("operation"), "operation")
    kept(events.select(F.lit("change").alias("measurement"), tags.alias("tags"), F.lit("changed").alias("field"),
                       F.coalesce("nb_changes", F.lit(0)).cast("bigint").alias("v_long"), "seq", "ts",
                       F.to_date("ts").alias("date")), f"{out}/points", ["measurement", "date"])
    return events.select("seq", "table_name", "operation", "id", "changed", "nb_changes", "ts")


# ---------------------------------------------------------------- change logs

def change_log_compact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The change log with only the last record per key, written by topic."""
    return _deliver(changes.change_log_compact(spark, data_dir), out, "compacted", by=["topic"])


def table_snapshot_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each member row as a snapshot event, sent to the table's change topic."""
    def records(t: DataFrame) -> DataFrame:
        return keyed_records(cdc.snapshot_json(t), F.col("topic"), F.col("key"), F.col("value"))

    return _deliver(changes.table_snapshot_events(spark, data_dir), out, "snapshot", records)


def entity_change_capture(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Change events of the entity logs, sent to one change log per entity, keyed by id."""
    def records(t: DataFrame) -> DataFrame:
        event = F.when(~F.col("tombstone"), encode_json([J.text_map(F.col(c)).alias(c) for c in ("before", "after")]
                                                        + [F.col("op"), F.col("ts_ms")]))
        return keyed_records(t, F.concat("topic", F.lit(".changes")), F.col("id").cast("string"), event, ["offset", "tombstone"], F.timestamp_millis("ts_ms"))

    return _deliver(changes.entity_change_capture(spark, data_dir), out, "captured", records)


def unwrapped_change_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """After images with one tombstone per delete as a log, and the current rows of each source table.

    Both are made from the events in ``out/events``, so the change log is parsed once.
    """
    out = out or work_dir(spark, "unwrapped")
    events = cdc.unwrap(cdc.parse_envelopes(changes.change_records(spark, data_dir)))
    events = kept(events.select("topic", "partition", "offset", "id", "tombstone", "deleted", "row", "ts_ms"), f"{out}/events")
    log = cdc.unwrapped_log(events)
    log_write(keyed_records(log, F.col("topic"), F.col("id").cast("string"), F.col("value"), ["offset", "partition"]), f"{out}/logs")
    return kept(cdc.current_tables(events), f"{out}/table", ["table_name"])


def member_team_asof_join(spark: SparkSession, data_dir: str, out: str | None = None,
                          topic: str = "members-with-team") -> DataFrame:
    """Member changes with the name of their team at that time, sent to ``topic`` keyed by member id."""
    return _deliver(changes.member_team_asof_join(spark, data_dir), out, "members-with-team", lambda t: keyed_records(
        t, F.lit(topic), F.col("member_id").cast("string"), _row_json(t, "partition", "offset"), ["ts_ms", "offset", "partition"],
        F.timestamp_millis("ts_ms")))


def member_team_enrichment(spark: SparkSession, data_dir: str, out: str | None = None,
                           topic: str = "enriched-members") -> DataFrame:
    """Members with address and team, sent to ``topic`` as JSON keyed by id, nulls kept."""
    return _deliver(entities.member_team_enrichment(spark, data_dir), out, "enriched-members", lambda t: keyed_records(
        t, F.lit(topic), F.col("key").cast("string"), _row_json(t, "key", "ts"), ["ts"], F.col("ts")))
