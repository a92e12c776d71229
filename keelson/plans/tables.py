"""Jobs over polled database tables, container logs and producer actions applied to
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.functions.json import text_map
from keelson.operators import actions as act
from keelson.operators.transforms import filter_equals, filter_like
from keelson.plans.entities import ACTION_TOPIC, DELETE_OPERATIONS, latest_entity_by_key, topic_records
from keelson.plans.vocab import CLASSES
from keelson.sources import container_logs as logs_src
from keelson.sources import polling
from keelson.sources.json_codec import encode_json
from keelson.sources.logs import read_table

MEMBER_COLUMNS = ["id", "firstName", "lastName", "gender", "phone", "maritalStatus", "teamId", "age", "role",
                  "last_modified"]


def teams_named(spark: SparkSession, data_dir: str, name: str = "Norvale otters") -> DataFrame:
    """Teams whose name equals a literal exactly."""
    return filter_equals(read_table(spark, data_dir, "team_rows"), "name", name)


def members_name_like(spark: SparkSession, data_dir: str, pattern: str = "Ka%") -> DataFrame:
    """Members whose last name matches a LIKE pattern, case-sensitively."""
    return filter_like(read_table(spark, data_dir, "member_rows"), "lastName", pattern)


def even_age_sum_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of even ages per team."""
    m = read_table(spark, data_dir, "member_rows").filter(F.col("age") % 2 == 0)
    return m.groupBy(F.col("teamId").alias("team_id")).agg(F.sum("age").cast("bigint").alias("age_sum"))


def member_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows as a keyed JSON log, nulls written, last_modified in epoch ms."""
    m = read_table(spark, data_dir, "member_rows")
    cols = [F.col(c) for c in MEMBER_COLUMNS[:-1]] + [F.unix_millis("last_modified").alias("last_modified")]
    return m.select(F.col("id").cast("string").alias("key"), encode_json(cols).alias("value"))


def member_table_poll(spark: SparkSession, data_dir: str, cursor=("2026-03-03T12:00:00", 0),
                      now: str = "2026-03-04T12:00:00") -> DataFrame:
    """Member rows past a (last_modified, id) cursor and before the poll time."""
    return polling.poll(read_table(spark, data_dir, "member_rows"), "last_modified", "id", cursor, now)


def container_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container log documents without the log shipper's own, fields flattened."""
    return logs_src.ingest(read_table(spark, data_dir, "container_logs"))


def recent_container_logs(spark: SparkSession, data_dir: str, start: str = "2026-03-03T00:00:00",
                          end: str = "2026-03-03T01:00:00", n: int = 500) -> DataFrame:
    """Up to ``n`` documents in a time range, newest first."""
    return logs_src.recent(read_table(spark, data_dir, "container_logs"), start, end, n)


def prepared_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's actions on known tables, decoded and numbered in order."""
    return act.prepare(topic_records(spark, data_dir, [ACTION_TOPIC]), CLASSES, DELETE_OPERATIONS)


def apply_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member, team and address tables after applying every action."""
    return act.final_tables(prepared_actions(spark, data_dir))


def change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row change that applying the actions makes, with the fields an update changed."""
    ev = act.change_events(prepared_actions(spark, data_dir))
    return ev.select("seq", "table_name", "operation", "id", "changed", "nb_changes", "ts")


def entity_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the tables built from the actions held against the entity logs.

    ``status`` is ``only_log``, ``only_table``, ``different`` or ``same``; ``fields`` names what
    differs.  Values compare as text, and a missing field equals a JSON null.
    """
    log = latest_entity_by_key(spark, data_dir).filter(F.col("id").isNotNull()).select(
        F.col("topic").alias("table_name"), "id", F.lit(True).alias("in_log"), text_map(F.col("value")).alias("logged"))
    table = apply_actions(spark, data_dir).select("table_name", "id", F.lit(True).alias("in_table"), "row")
    names = F.array_union(*[F.coalesce(F.map_keys(c), F.array().cast("array<string>")) for c in ("logged", "row")])
    differing = F.array_sort(F.filter(names, lambda k: ~F.try_element_at("logged", k).eqNullSafe(F.try_element_at("row", k))))
    both = log.join(table, ["table_name", "id"], "full").withColumn(
        "fields", F.when(F.col("in_log") & F.col("in_table"), differing).otherwise(F.array().cast("array<string>")))
    status = (F.when(F.col("in_table").isNull(), "only_log").when(F.col("in_log").isNull(), "only_table")
              .when(F.size("fields") > 0, "different").otherwise("same"))
    return both.select("table_name", "id", status.alias("status"), "fields")
