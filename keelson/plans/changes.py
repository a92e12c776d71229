"""Jobs over the database change log (``change_log``) and the entity logs turned into
change events.

``change_log`` holds topics ``dbserver1.mydb.<Table>`` keyed by ``{"id": n}`` whose
values are change envelopes, bare or wrapped with a schema, plus tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.functions import json as J
from keelson.functions.plan import computed_once
from keelson.functions.text import utf8
from keelson.operators import cdc, ordered
from keelson.session import work_dir
from keelson.sources import avro_frames
from keelson.sources.logs import distinct_records, read_table, topics, topics_matching
from keelson.sources.stores import kept

CHANGE_TOPICS = r"^dbserver1\.mydb\..+"
MEMBER_TOPIC = "dbserver1.mydb.Member"
TEAM_TOPIC = "dbserver1.mydb.Team"


def change_records(spark: SparkSession, data_dir: str, pattern: str | None = None,
                   names=None) -> DataFrame:
    """Distinct change-log records with key and value as text."""
    log = read_table(spark, data_dir, "change_log")
    if pattern:
        log = topics_matching(log, pattern)
    if names:
        log = topics(log, names)
    return (distinct_records(log).withColumn("key_text", utf8(F.col("key")))
            .withColumn("value_text", utf8(F.col("value"))))


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelope rows of every readable change-log value, tombstones normalised."""
    rows, _bad = cdc.decode_envelopes(change_records(spark, data_dir))
    return rows.select("topic", "partition", "offset", "tombstone", "wrapped", "op", "ts_ms", "table_name",
                       "file", "pos", "row_no", "snapshot", "before", "after")


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log records that are not JSON, with position and raw text."""
    _rows, bad = cdc.decode_envelopes(change_records(spark, data_dir))
    return bad.select("topic", "partition", "offset", F.col("value_text").alias("raw"))


def change_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change event reduced to its time, operation and table."""
    o = cdc.outline(change_records(spark, data_dir))
    return o.select("topic", "partition", "offset", "time_ms", "op", "table_name")


def update_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns each update changed, in the order of its before image, and their count."""
    d = cdc.field_diff(cdc.parse_envelopes(change_records(spark, data_dir)))
    return d.select("topic", "partition", "offset", "table_name", "id", "changed", "nb_changes")


def change_diff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metric line per change event of every change topic, read as one stream."""
    lines = cdc.diff_lines(cdc.parse_envelopes(change_records(spark, data_dir, pattern=CHANGE_TOPICS)))
    return lines.select("topic", "partition", "offset", "line")


def change_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log compacted to the last record per key in each topic partition."""
    return cdc.compact(read_table(spark, data_dir, "change_log"))


def unwrapped_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table rows per source table and id, from after images, deletes removed."""
    u = cdc.unwrap(cdc.parse_envelopes(change_records(spark, data_dir)))
    return cdc.current_tables(u)


def table_row_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each version of each captured row with its time span, written as a table per source table."""
    history = cdc.row_history(cdc.unwrap(cdc.parse_envelopes(change_records(spark, data_dir))))
    return kept(history, out or work_dir(spark, "row-history"), ["table_name"])


def _current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return unwrapped_change_table(spark, data_dir).filter(F.col("table_name") == table)


def team_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members of each current team.

    Members are counted per team id first, so the join sees one row per team id and a
    popular team does not skew it.
    """
    teams = _current(spark, data_dir, "Team").select(
        F.col("id").alias("team_id"), F.try_element_at("row", F.lit("name")).alias("team_name"),
        F.col("id").cast("string").alias("team_key"))
    members = (_current(spark, data_dir, "Member")
               .groupBy(F.try_element_at("row", F.lit("teamId")).alias("team_key"))
               .agg(F.count(F.lit(1)).alias("members")))
    return (teams.join(members, "team_key", "left")
            .select("team_id", "team_name", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def member_team_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members joined to the current team named by their team id (left join)."""
    members = _current(spark, data_dir, "Member").select(
        F.col("id").alias("member_id"),
        F.try_element_at("row", F.lit("firstName")).alias("first_name"),
        F.try_element_at("row", F.lit("lastName")).alias("last_name"),
        J.integer_text_to_long(F.try_element_at("row", F.lit("teamId"))).alias("team_id"))
    teams = _current(spark, data_dir, "Team").select(
        F.col("id").alias("team_id"), F.try_element_at("row", F.lit("name")).alias("team_name"))
    return members.join(teams, "team_id", "left").select(
        "member_id", "first_name", "last_name", "team_id", "team_name")


#: Among changes of one moment those of teams come first.
TEAM_ORDER = ["ts_ms", "side", "offset"]


def team_events(recs: DataFrame) -> DataFrame:
    """Team changes (``side`` 0, with ``team_state``) and member changes (1) in one table by ``team_id``.

    A deleted team has a state with a null name, so that it is not taken for its earlier one.
    """
    p = cdc.parse_envelopes(recs).filter(F.col("is_envelope"))
    op = J.get_string(F.col("env"), "$.op")
    ts = J.get_long(F.col("env"), "$.ts_ms")
    teams = p.filter(F.col("topic") == TEAM_TOPIC).select(
        J.get_long(J.parse(F.col("key_text")), "$.id").alias("team_id"), ts.alias("ts_ms"),
        F.lit(0).alias("side"), F.col("offset"), F.col("partition"),
        F.struct(F.when(F.coalesce(op, F.lit("")) != "d", F.try_element_at("after", F.lit("name"))).alias("name")).alias("team_state"),
        F.lit(None).cast("bigint").alias("member_id"), F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"))
    members = p.filter((F.col("topic") == MEMBER_TOPIC) & (F.coalesce(op, F.lit("")) != "d") & F.col("after").isNotNull()).select(
        J.integer_text_to_long(F.try_element_at("after", F.lit("teamId"))).alias("team_id"), ts.alias("ts_ms"),
        F.lit(1).alias("side"), F.col("offset"), F.col("partition"),
        F.lit(None).cast("struct<name:string>").alias("team_state"),
        J.integer_text_to_long(F.try_element_at("after", F.lit("id"))).alias("member_id"),
        F.try_element_at("after", F.lit("firstName")).alias("first_name"),
        F.try_element_at("after", F.lit("lastName")).alias("last_name"))
    return teams.filter(F.col("team_id").isNotNull()).unionByName(members)


def with_team_names(events: DataFrame) -> DataFrame:
    """The member changes of :func:`team_events` with the latest team name before each."""
    events, chunk = ordered.in_chunks(events, TEAM_ORDER)
    carried = ordered.last_non_null(events, ["team_id"], TEAM_ORDER, chunk, "team_state", "current")
    return (carried.filter(F.col("side") == 1)
            .select("partition", "offset", "member_id", "first_name", "last_name", "team_id",
                    F.when(F.col("team_id").isNotNull(), F.col("current.name")).alias("team_name"), "ts_ms"))


def member_team_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member change enriched with its team's name as the team table stood then.

    Team events and member events are unioned and ordered by time; the latest team state carries
    forward to each member event.  Chunks of a million events keep a popular team parallel.
    """
    return with_team_names(team_events(change_records(spark, data_dir, names=[MEMBER_TOPIC, TEAM_TOPIC])))


def change_rate_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes per table and operation per minute, with the columns that updates changed.

    Counts every change event that has a diff line, also where lines are equal.
    """
    lines = cdc.diff_lines(cdc.parse_envelopes(change_records(spark, data_dir, pattern=CHANGE_TOPICS)))
    op = J.get_string(F.col("env"), "$.op")
    bucket = F.window(F.timestamp_millis(J.get_long(F.col("env"), "$.ts_ms")), "1 minute").start
    events = lines.select(
        bucket.alias("bucket_start"), J.get_string(F.col("env"), "$.source.table").alias("table_name"),
        F.when(op == "u", "update").when(op == "d", "delete").otherwise("insert").alias("operation"),
        F.when(op == "u", F.size(cdc.changed_columns(F.col("before"), F.col("after")))).alias("nb"))
    return events.groupBy("bucket_start", "table_name", "operation").agg(
        F.count(F.lit(1)).alias("changes"), F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("changed_columns"))


# ---------------------------------------------------------------- capture from the entity logs

def entity_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events with before and after images from each entity's successive versions."""
    log = topics(read_table(spark, data_dir, "producer_log"), ["Member", "Address", "Team"])
    recs = (distinct_records(log).withColumn("key_text", utf8(F.col("key")))
            .withColumn("value_text", utf8(F.col("value"))))
    valid = recs.filter(F.col("key").isNotNull()
                        & (F.col("value_text").isNull() | J.parse(F.col("value_text")).isNotNull()))
    ev = cdc.capture_versions(valid.select("topic", "key_text", "offset", "timestamp", "value_text"),
                              "key_text", "offset", "value_text")
    return ev.select("topic", J.integer_text_to_long(F.col("key_text")).alias("id"), "op", "tombstone",
                     "before", "after", F.unix_millis("timestamp").alias("ts_ms"), "offset")


def table_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member table row as a snapshot change event for ``dbserver1.mydb.Member``."""
    rows = read_table(spark, data_dir, "member_rows")
    after = F.struct("id", "firstName", "lastName", "gender", "phone", "maritalStatus", "teamId", "age", "role",
                     F.unix_millis("last_modified").alias("last_modified"))
    return cdc.snapshot_envelope(rows, "dbserver1", "mydb", "Member", after)


# ---------------------------------------------------------------- registry-framed Avro

TEAM_ROW = "id bigint, name string, city string, email string, last_modified bigint"


def _avro_records(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = avro_frames.schemas_by_id(read_table(spark, data_dir, "avro_schemas"))
    framed = avro_frames.with_frames(distinct_records(read_table(spark, data_dir, "avro_log")))
    return computed_once(framed.withColumn("json", avro_frames.decoded(schemas)("schema_id", "avro_body")))


def avro_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows of the Avro log, typed, whichever schema version wrote them.

    Polled rows have no ``op``.  Change events give the after image, deletes the before image, and a
    tombstone a row with only its position.  Values that no registered schema fits are set aside by
    :func:`avro_quarantine`.
    """
    r = _avro_records(spark, data_dir).filter(F.col("value").isNull() | F.col("json").isNotNull())
    v = F.from_json("json", f"{TEAM_ROW}, team_email string, op string, ts_ms bigint, before struct<{TEAM_ROW}>, after struct<{TEAM_ROW}>")
    r = r.withColumn("v", v).withColumn("image", F.coalesce("v.after", "v.before"))
    return r.select("topic", "partition", "offset", "timestamp", "schema_id", F.col("value").isNull().alias("tombstone"),
                    "v.op", F.timestamp_millis("v.ts_ms").alias("changed_at"),
                    *[F.coalesce(f"image.{c}", f"v.{c}").alias(c) for c in ("id", "name", "city")],
                    F.coalesce("image.email", "v.team_email").alias("email"),
                    F.timestamp_millis(F.coalesce("image.last_modified", "v.last_modified")).alias("last_modified"))


def avro_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the Avro log that are unframed, truncated or of an unknown schema, as they came."""
    r = _avro_records(spark, data_dir).filter(F.col("value").isNotNull() & F.col("json").isNull())
    return r.select("topic", "partition", "offset", "framed", "schema_id", "value")
