"""Jobs over the producer's entity and action logs (``producer_log``).

The log holds topics ``Member``, ``Address`` and ``Team`` (key = entity id, value = the
entity as JSON, null = tombstone) and ``RandomProducerAction`` (unkeyed actions
``{"operation", "clazz", "object"}``).  Every job counts replayed copies of a record
once and reads only the topics it needs, so the topic filter reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.functions import json as J
from keelson.functions.text import utf8
from keelson.operators import aggregates, ordered, windows
from keelson.sources import json_codec
from keelson.sources.logs import distinct_records, read_table, topics

ENTITY_TOPICS = ("Member", "Address", "Team")
ACTION_TOPIC = "RandomProducerAction"
DELETE_OPERATIONS = ("DELETE_TEAM", "DELETE_MEMBER")


def producer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "producer_log")


def topic_records(spark: SparkSession, data_dir: str, names) -> DataFrame:
    """Distinct records of the given topics with key and value as text."""
    log = topics(producer_log(spark, data_dir), names)
    return (distinct_records(log).withColumn("key_text", utf8(F.col("key")))
            .withColumn("value_text", utf8(F.col("value"))))


def member_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records whose value is a JSON object, with the declared fields typed."""
    recs = json_codec.parse_valid_object(topic_records(spark, data_dir, ["Member"]), "value_text")
    return recs.select("*", *[json_codec.typed_field(F.col("v"), n, k).alias(n)
                              for n, k in json_codec.MEMBER_FIELDS])


def action_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct action records whose value is valid JSON, parsed as ``v``."""
    recs = topic_records(spark, data_dir, [ACTION_TOPIC])
    return recs.withColumn("v", J.parse(F.col("value_text"))).filter(F.col("v").isNotNull())


# ---------------------------------------------------------------- decoding and projection

def member_json_decode(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """Member log values as typed columns; tombstones stay rows, invalid values are set aside."""
    recs = topic_records(spark, data_dir, ["Member"])
    rows, _bad = json_codec.decode_json(recs, "value_text", json_codec.MEMBER_FIELDS, on_error)
    return rows.select("partition", "offset", J.integer_text_to_long(F.col("key_text")).alias("key_id"),
                       "tombstone", *[n for n, _ in json_codec.MEMBER_FIELDS])


def member_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records that are not JSON objects, with their position and raw text."""
    recs = topic_records(spark, data_dir, ["Member"])
    _rows, bad = json_codec.decode_json(recs, "value_text", json_codec.MEMBER_FIELDS, "skip")
    return bad.select("topic", "partition", "offset", F.col("value_text").alias("raw"))


def member_system_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member stream with the record time (epoch ms) and key first, then chosen fields."""
    m = member_facts(spark, data_dir)
    return m.select(F.unix_millis("timestamp").alias("rowtime"), F.col("key_text").alias("rowkey"),
                    "id", "firstname", "lastname", "age", "partition", "offset")


def adult_member_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members older than 18 (null age dropped), value text unchanged."""
    m = member_facts(spark, data_dir)
    return m.filter(F.col("age") > 18).select("partition", "offset", "timestamp",
                                              F.col("key_text").alias("key"), F.col("value_text").alias("value"))


def action_object_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of each action's nested object.

    Integers come from a JSON integer or a text holding a decimal integer; anything else
    (missing, null, fraction, other text) is null.  Invalid JSON gives a row of nulls.
    """
    recs = topic_records(spark, data_dir, [ACTION_TOPIC]).withColumn("v", J.parse(F.col("value_text")))
    v = F.col("v")
    return recs.select("partition", "offset",
                       J.get_string(v, "$.operation").alias("operation"),
                       J.get_string(v, "$.clazz").alias("clazz"),
                       J.get_long_lenient(v, "$.object.id").alias("object_id"),
                       J.get_long_lenient(v, "$.object.teamId").alias("team_id"),
                       J.get_int_lenient(v, "$.object.age").alias("age"),
                       J.get_string(v, "$.object.country").alias("country"))


def object_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation: actions whose object has a non-null teamId, and all actions."""
    a = action_records(spark, data_dir)
    has_team = J.has_path(F.col("v"), "$.object.teamId") & ~J.is_json_null(F.col("v"), "$.object.teamId")
    return (a.withColumn("operation", J.get_string(F.col("v"), "$.operation"))
            .groupBy("operation")
            .agg(F.count_if(has_team).alias("n_team_id"), F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- aggregates

def member_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age statistics per last name: integer average, sum, count, maximum, minimum."""
    return aggregates.group_stats(member_facts(spark, data_dir), "lastname", "age")


def running_member_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last name's statistics after every member record, in record-time order.

    Rows are split into runs of a million and combined with a prefix over runs, so a
    last name carried by a hot entity does not run in a single task.
    """
    order = ["timestamp", "partition", "offset"]
    m = member_facts(spark, data_dir).filter(F.col("age").isNotNull()).select(*order, "lastname", "age")
    m, chunk = ordered.in_chunks(m, order)
    out = aggregates.running_group_stats(m, "lastname", "age", order, chunk)
    return out.select("partition", "offset", "lastname", "average", "sum_age", "n", "max_age", "min_age")


def lastname_hopping_count(spark: SparkSession, data_dir: str, size: str = "20 seconds",
                           advance: str = "20 seconds") -> DataFrame:
    """Member records per last name in hopping windows (size and advance are parameters)."""
    m = member_facts(spark, data_dir)
    out = windows.windowed_count(m, ["lastname"], "timestamp", size, advance)
    return out


def latest_entity_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity log read as a table: last record per key by offset; tombstones remove."""
    recs = topic_records(spark, data_dir, ENTITY_TOPICS).filter(F.col("key").isNotNull())
    valid = recs.filter(F.col("value_text").isNull() | J.parse(F.col("value_text")).isNotNull())
    table = aggregates.latest_by_key(valid.select("topic", "key_text", "offset", "value_text"),
                                     ["topic", "key_text"], ["offset"], "value_text")
    return table.select("topic", J.integer_text_to_long(F.col("key_text")).alias("id"),
                        F.col("value_text").alias("value"))


def late_record_audit(spark: SparkSession, data_dir: str, grace_seconds: float = 4 * 3600) -> DataFrame:
    """Records arriving more than the grace behind the newest earlier time of their partition."""
    log = distinct_records(producer_log(spark, data_dir))
    return windows.late_records(log, grace_seconds)


def approx_hot_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of their entity topic's keyed records.

    Counts are exact: per-key counts are combined map-side, and the per-topic totals
    (one row per topic) join back by topic.
    """
    recs = topic_records(spark, data_dir, ENTITY_TOPICS).filter(F.col("key").isNotNull())
    per_key = recs.groupBy("topic", "key_text").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("topic").agg(F.sum("n").alias("total"))
    shares = per_key.join(F.broadcast(totals), "topic").withColumn("share", F.col("n") / F.col("total"))
    return shares.filter(F.col("share") >= F.lit(min_share)).select(
        "topic", F.col("key_text").alias("key"), "share")


# ---------------------------------------------------------------- actions

def _action_columns(a: DataFrame) -> DataFrame:
    v = F.col("v")
    return a.select("*", J.get_string(v, "$.operation").alias("operation"),
                    J.get_string(v, "$.clazz").alias("clazz"))


def action_fanout_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action fanned out to its entity's keyed log and to the unkeyed audit log.

    Deletes put a tombstone on the entity log.  One ``explode`` of a two-element array
    gives both rows in a single pass.
    """
    a = _action_columns(action_records(spark, data_dir))
    obj_text = F.get_json_object(F.col("value_text"), "$.object")
    entity = F.struct(F.lit("entity").alias("kind"), F.col("clazz").alias("out_topic"),
                      F.get_json_object(F.col("value_text"), "$.object.id").alias("key"),
                      F.when(F.col("operation").isin(*DELETE_OPERATIONS), F.lit(None).cast("string"))
                      .otherwise(obj_text).alias("value"))
    audit = F.struct(F.lit("audit").alias("kind"), F.lit(ACTION_TOPIC).alias("out_topic"),
                     F.lit(None).cast("string").alias("key"), F.col("value_text").alias("value"))
    return (a.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                     F.explode(F.array(entity, audit)).alias("r"))
            .select("src_partition", "src_offset", "r.kind", "r.out_topic", "r.key", "r.value"))


def action_window_points(spark: SparkSession, data_dir: str, size: str = "20 seconds") -> DataFrame:
    """Actions per operation and per class in tumbling windows, as metric points.

    Each record yields two (tag, value) pairs through one ``explode``; a single
    aggregation counts both groupings.
    """
    a = _action_columns(action_records(spark, data_dir))
    tagged = a.select(F.window("timestamp", size).start.alias("window_start"),
                      F.explode(F.array(F.struct(F.lit("OPERATION").alias("tag_key"), F.col("operation").alias("tag_value")),
                                        F.struct(F.lit("CLAZZ").alias("tag_key"), F.col("clazz").alias("tag_value")))).alias("t"))
    return (tagged.groupBy("t.tag_key", "t.tag_value", "window_start").agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit("kafka_consumer_ksql").alias("measurement"), "tag_key", "tag_value", "window_start", "count"))


def json_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nested path of each topic's JSON objects, with coverage and JSON types."""
    from keelson.sources.discovery import discover_fields

    recs = distinct_records(producer_log(spark, data_dir))
    return discover_fields(recs.select("topic", utf8(F.col("value")).alias("value_text")), "topic", "value_text")


# ---------------------------------------------------------------- joins

def _entities(spark: SparkSession, data_dir: str, topic: str, fields, name: str) -> DataFrame:
    recs = json_codec.parse_valid_object(topic_records(spark, data_dir, [topic]), "value_text")
    return recs.select(J.integer_text_to_long(F.col("key_text")).alias("key"),
                       json_codec.entity_struct(F.col("v"), fields).alias(name),
                       F.col("timestamp").alias(f"{name}_ts"),
                       F.struct("partition", "offset").alias(f"{name}_id"))


def member_team_enrichment(spark: SparkSession, data_dir: str, pair_within: float = 30,
                           team_within: float = 50) -> DataFrame:
    """Adult members joined to their US addresses within 30 s, then full-outer-joined to
    teams of the same key within 50 s, as nested records.

    A pair's time is the later of its two; the output time is the latest of the row's
    parts.  Filters apply to the inputs, before the outer join, so team-only rows stay.
    """
    from keelson.operators.joins import interval_join, interval_pairs

    members = _entities(spark, data_dir, "Member", json_codec.MEMBER_FIELDS, "member").filter(F.col("member.age") > 18)
    addresses = (_entities(spark, data_dir, "Address", json_codec.ADDRESS_FIELDS, "address")
                 .filter(F.col("address.country") == "USA"))
    teams = _entities(spark, data_dir, "Team", json_codec.TEAM_FIELDS, "team")
    pairs = interval_pairs(members, addresses, "key", "member_ts", "address_ts", pair_within)
    pairs = pairs.withColumn("pair_ts", F.greatest("member_ts", "address_ts")).withColumn(
        "pair_id", F.struct("member_id", "address_id"))
    joined = interval_join(pairs, teams, "key", "pair_ts", "team_ts", team_within, "full", "pair_id", "team_id")
    return joined.select("key", "member", "address", "team", F.greatest("pair_ts", "team_ts").alias("ts"))
