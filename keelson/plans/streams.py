"""Jobs that run as Structured Streaming queries over the log tables.

Each query reads its log as a stream, writes through a checkpoint under a fresh folder
in the shared checkpoint root, and returns the table it keeps, read back in batch.
Passing the same ``work`` folder again resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from keelson import files
from keelson.functions import json as J
from keelson.functions.text import first_token, utf8
from keelson.operators import cdc, ordered
from keelson.operators.aggregates import integer_average, running_group_stats
from keelson.operators.joins import stream_interval_join
from keelson.plans import changes, metrics
from keelson.plans.vocab import OPERATIONS
from keelson.session import work_dir
from keelson.sources import appends, json_codec
from keelson.sources.logs import LOG_COLUMNS, LOG_SCHEMA, RECORD_ID, forward, keyed_records, read_log
from keelson.streaming import jobs, ledger

GRACE = "4 hours"


def _member_ages(log: DataFrame) -> DataFrame:
    """Valid member records of a log with the fields that the jobs below need."""
    m = log.filter(F.col("topic") == "Member").withColumn("value_text", utf8(F.col("value"))).withColumn("v", J.parse(F.col("value_text")))
    return m.filter(J.is_object(F.col("v"))).select(
        "partition", "offset", "timestamp", utf8(F.col("key")).alias("key"), F.col("value_text").alias("value"),
        json_codec.typed_field(F.col("v"), "lastname", "string").alias("lastname"),
        json_codec.typed_field(F.col("v"), "age", "int").alias("age"))


def _kept_records(stream: DataFrame, out: str, rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    ledger.run_records(stream, out, rows)
    return appends.read(stream.sparkSession, out, rows(stream).schema)


def _kept_totals(stream: DataFrame, out: str, keys: list[str], rows: Callable[[DataFrame], DataFrame], combine: dict) -> DataFrame:
    ledger.run_totals(stream, out, keys, rows, combine)
    return ledger.read_totals(stream.sparkSession, out, keys, rows(stream).schema)


def adult_member_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A derived stream kept running: members older than 18, as a table others read.

    A restart with the same folder neither loses nor repeats records.
    """
    stream = jobs.table_stream(spark, data_dir, "producer_log").filter(F.col("topic") == "Member")
    return _kept_records(stream, work or work_dir(spark, "adult_members"),
                         lambda log: _member_ages(log).filter(F.col("age") > 18).drop("lastname", "age"))


def streaming_action_counts(spark: SparkSession, data_dir: str, work: str | None = None,
                            size: str = "20 seconds", grace: str = GRACE) -> DataFrame:
    """Action counts per operation in 20 s windows, run as a stream with a 4 h grace.

    Updated windows are written per micro-batch; the kept table is the latest count per
    (operation, window).  Records more than the grace behind the newest time seen may be
    dropped by the watermark.
    """
    work = work or work_dir(spark, "action_counts")
    s = jobs.table_stream(spark, data_dir, "producer_log").filter(F.col("topic") == "RandomProducerAction")
    s = s.withWatermark("timestamp", grace).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    s = s.withColumn("v", J.parse(utf8(F.col("value")))).filter(F.col("v").isNotNull())
    counts = (s.groupBy(J.get_string(F.col("v"), "$.operation").alias("operation"), F.window("timestamp", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select("operation", F.col("w.start").alias("window_start"), "count"))
    out = os.path.join(work, "updates")
    jobs.run_updates(counts, out, os.path.join(work, "checkpoint"))
    if not files.exists(spark, out):
        return spark.createDataFrame([], "operation string, window_start timestamp, count bigint")
    table = jobs.read_updates_table(spark, out, ["operation", "window_start"])
    return table.filter(F.col("count") > 0).select("operation", "window_start", "count")


def member_stats_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The per-last-name age statistics kept as a table, updated as member records arrive."""
    stream = jobs.table_stream(spark, data_dir, "producer_log").filter(F.col("topic") == "Member")
    totals = _kept_totals(stream, work or work_dir(spark, "member_stats"), ["lastname"],
                          lambda log: _member_ages(log).groupBy("lastname").agg(*_statistics("age")), _ADD_STATISTICS)
    return totals.select("lastname", integer_average("sum_age", "n").alias("average"), "sum_age", "n", "max_age", "min_age")


_ADD_STATISTICS = {"sum_age": F.sum, "n": F.sum, "max_age": F.max, "min_age": F.min}


def _statistics(age: str) -> list[Column]:
    return [F.sum(age).cast("bigint").alias("sum_age"), F.count(age).alias("n"), F.max(age).alias("max_age"), F.min(age).alias("min_age")]


def running_member_stats_stream(spark: SparkSession, data_dir: str, work: str | None = None, grace: str = "7 hours",
                                final: bool = True) -> DataFrame:
    """The last name's statistics after every member record, as records arrive, in record-time order.

    Records wait until none is expected before them; ``final`` lets the last ones go too.
    """
    order = ["timestamp", "partition", "offset"]
    result = ["partition", "offset", "lastname", "average", "sum_age", "n", "max_age", "min_age"]

    def release(due: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        totals = due.groupBy("lastname").agg(*_statistics("age"))
        runs, chunk = ordered.in_chunks(due, order)
        now = running_group_stats(runs, "lastname", "age", order, chunk)
        if carried is not None:
            totals = carried.unionByName(totals).groupBy("lastname").agg(*[f(c).alias(c) for c, f in _ADD_STATISTICS.items()])
            old = carried.select(F.col("lastname").alias("__name"), *[F.col(c).alias(f"__{c}") for c in _ADD_STATISTICS])
            now = now.join(old, F.col("lastname").eqNullSafe(F.col("__name")), "left").select(
                "partition", "offset", "lastname", (F.col("sum_age") + F.coalesce("__sum_age", F.lit(0))).alias("sum_age"),
                (F.col("n") + F.coalesce("__n", F.lit(0))).alias("n"), F.greatest("max_age", "__max_age").alias("max_age"),
                F.least("min_age", "__min_age").alias("min_age")).withColumn("average", integer_average("sum_age", "n"))
        return now.select(result), totals

    work = work or work_dir(spark, "running_stats")
    stream = jobs.table_stream(spark, data_dir, "producer_log").filter(F.col("topic") == "Member")
    ledger.run_in_order(stream, work, "timestamp", grace,
                        lambda log: _member_ages(log).filter(F.col("age").isNotNull()).drop("key", "value"), release, final)
    return appends.read(spark, work, "partition int, offset bigint, lastname string, average bigint, sum_age bigint, n bigint, "
                                     "max_age int, min_age int")


def member_team_asof_stream(spark: SparkSession, data_dir: str, work: str | None = None, grace: str = "7 hours",
                            final: bool = True) -> DataFrame:
    """Member changes with the name that their team had at that time, as changes arrive.

    The last version of each team is carried on; changes wait until no earlier one is expected.
    """
    def release(due: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        events = due if carried is None else due.unionByName(carried)
        teams = events.filter("side = 0")
        latest = teams.groupBy("team_id").agg(F.max_by(F.struct(*[c for c in teams.columns if c != "team_id"]), F.struct(*changes.TEAM_ORDER)).alias("r"))
        return changes.with_team_names(events), latest.select("team_id", "r.*").select(teams.columns)

    work = work or work_dir(spark, "members_with_team")
    stream = jobs.table_stream(spark, data_dir, "change_log").filter(F.col("topic").isin(changes.MEMBER_TOPIC, changes.TEAM_TOPIC))

    def rows(log: DataFrame) -> DataFrame:
        return changes.team_events(log.withColumn("key_text", utf8(F.col("key"))).withColumn("value_text", utf8(F.col("value")))).withColumn(
            "ts", F.timestamp_millis("ts_ms"))

    ledger.run_in_order(stream, work, "ts", grace, rows, release, final)
    return appends.read(spark, work, "partition int, offset bigint, member_id bigint, first_name string, last_name string, team_id bigint, "
                                     "team_name string, ts_ms bigint")


def member_team_enrichment_stream(spark: SparkSession, data_dir: str, work: str | None = None, grace: str = "7 hours",
                                  max_files: int | None = None) -> DataFrame:
    """Adult members joined to their US addresses and then, with all rows kept, to teams, as records arrive.

    Both joins hold records only until their partners can no longer come within ``grace``.  A pair or
    team without a partner appears then, so the last such rows follow with later records.  One query
    writes the pairs, with their teams, and another the teams that no pair met.
    """
    work = work or work_dir(spark, "enriched_members")
    log = jobs.table_stream(spark, data_dir, "producer_log", max_files)
    log = log.withWatermark("timestamp", grace).dropDuplicatesWithinWatermark(RECORD_ID)

    def entities(topic: str, fields, name: str) -> DataFrame:
        own = log.filter(F.col("topic") == topic).withColumn("v", J.parse(utf8(F.col("value")))).filter(J.is_object(F.col("v")))
        return own.select(J.integer_text_to_long(utf8(F.col("key"))).alias(f"{name}_key"), json_codec.entity_struct(F.col("v"), fields).alias(name),
                          F.col("timestamp").alias(f"{name}_ts"))

    members = entities("Member", json_codec.MEMBER_FIELDS, "member").filter(F.col("member.age") > 18)
    addresses = entities("Address", json_codec.ADDRESS_FIELDS, "address").filter(F.col("address.country") == "USA")
    teams = entities("Team", json_codec.TEAM_FIELDS, "team")
    pairs = stream_interval_join(members, addresses, "member_key", "address_key", "member_ts", "address_ts", (-30, 30))
    # Only the member's time goes on as the pair's event time; it is at most 30 s before the pair's own.
    pairs = pairs.select("member_key", "member", "address", "member_ts", F.timestamp_micros(F.greatest(
        F.unix_micros("member_ts"), F.unix_micros("address_ts"))).alias("pair_ts"))
    near = F.abs(F.unix_micros("team_ts") - F.unix_micros("pair_ts")) <= 50_000_000
    for kept, how in (("pairs", "left_outer"), ("teams", "right_outer")):
        joined = stream_interval_join(pairs, teams, "member_key", "team_key", "member_ts", "team_ts", (-50, 80), how, near)
        joined = joined if kept == "pairs" else joined.filter(F.col("member_key").isNull())
        out = joined.select(F.coalesce("member_key", "team_key").alias("key"), "member", "address", "team", F.timestamp_micros(F.greatest(
            F.unix_micros("pair_ts"), F.unix_micros("team_ts"))).alias("ts"))
        jobs.run_to_files(out, f"{work}/{kept}/table", f"{work}/{kept}/checkpoint")
    return spark.read.schema(out.schema).parquet(f"{work}/pairs/table", f"{work}/teams/table")


def change_diff_lines_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The change-diff lines run as a stream over every change topic, written to a log."""
    stream = jobs.table_stream(spark, data_dir, "change_log").filter(F.col("topic").rlike(changes.CHANGE_TOPICS))

    def rows(log: DataFrame) -> DataFrame:
        log = log.withColumn("key_text", utf8(F.col("key"))).withColumn("value_text", utf8(F.col("value")))
        return cdc.diff_lines(cdc.parse_envelopes(log)).select("topic", "partition", "offset", "line")

    return _kept_records(stream, work or work_dir(spark, "diff_lines"), rows)


def first_token_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Records per first token as a running count: each batch stores the counts that it changed."""
    return _kept_totals(jobs.table_stream(spark, data_dir, "metric_lines"), work or work_dir(spark, "token_counts"), ["token"],
                        lambda log: log.groupBy(first_token(utf8(F.col("value"))).alias("token")).agg(F.count(F.lit(1)).alias("count")),
                        {"count": F.sum})


def flush_batch_sizes(spark: SparkSession, data_dir: str, work: str | None = None, every: str = "10 seconds") -> DataFrame:
    """The metric log handed over in batches, and the size of each by log partition and interval.

    Each batch is one append of ``work`` with its records, there once and for all under its number, so
    a receiver that takes the numbers in turn gets every record exactly once.
    """
    work = work or work_dir(spark, "flushes")
    ledger.run_records(jobs.table_stream(spark, data_dir, "metric_lines"), work, lambda log: log.select(LOG_COLUMNS))
    batches = spark.read.parquet(work).withColumnRenamed("append", "batch")
    return (batches.groupBy("batch", F.col("partition").alias("task"), F.window("timestamp", every).alias("w"))
            .agg(F.count(F.lit(1)).alias("size")).select("batch", "task", F.col("w.start").alias("flush_start"), "size"))


def metric_log_fanout(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The metric log's first job whole: what is new is taken in once and feeds all outputs.

    Under ``work``: ``batches`` has the new records batch by batch, ``logs`` the copies prefixed by
    partition and the lines routed by length, ``tokens`` and ``windows`` the records per first token, over
    all time and per 10 s.  Returns the number of rows of each output.
    """
    work = work or work_dir(spark, "fanout")
    ledger.run_records(jobs.table_stream(spark, data_dir, "metric_lines"), f"{work}/batches", lambda log: log.select(LOG_COLUMNS))

    def records(batch: DataFrame) -> DataFrame:
        text = batch.withColumn("value_text", utf8(F.col("value")))
        copy = F.struct(F.lit("prefixed").alias("topic"), F.concat_ws(" ", "partition", "value_text").alias("value"))
        routed = metrics.length_branches(text).select(
            "partition", "offset", "timestamp", "key", F.explode(F.array(copy, F.struct(F.col("branch").alias("topic"), F.col("value_text").alias("value")))).alias("r"))
        return keyed_records(routed, F.col("r.topic"), F.col("key"), F.col("r.value"), ["offset", "partition"], F.col("timestamp"))

    forward(spark, f"{work}/batches", LOG_SCHEMA, f"{work}/logs", "fanout", records)
    token, add = first_token(utf8(F.col("value"))).alias("token"), {"count": F.sum}
    n = F.count(F.lit(1)).alias("count")
    start = F.window("timestamp", "10 seconds").start.alias("window_start")
    outputs = [read_log(spark, f"{work}/logs").groupBy(F.col("topic").alias("output")).agg(F.count(F.lit(1)).alias("rows"))]
    for name, keys, by in (("tokens", ["token"], [token]), ("windows", ["token", "window_start"], [token, start])):
        table = _kept_totals(jobs.log_stream(spark, f"{work}/batches"), f"{work}/{name}", keys, lambda log: log.groupBy(*by).agg(n), add)
        outputs.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    return outputs[0].unionByName(outputs[1]).unionByName(outputs[2])


def action_peek_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The action log passed on unchanged, replays included, while each batch's records are counted.

    The counts come from the same pass over the rows and are stored with the batch; read them with
    :func:`action_counts`.
    """
    work = work or work_dir(spark, "peek")
    operation = F.get_json_object(utf8(F.col("value")), "$.operation")

    def write(batch: DataFrame, batch_id: int) -> None:
        def add(staged: str, state: dict) -> dict | None:
            if state.get("batch", -1) >= batch_id:
                return None
            seen = Observation()
            counts = [F.count_if(operation == o).alias(o) for o in OPERATIONS]
            other = F.count_if(~F.coalesce(operation.isin(*OPERATIONS), F.lit(False))).alias("other")
            batch.observe(seen, F.count(F.lit(1)).alias("records"), *counts, other).write.parquet(staged)
            return {"batch": batch_id, "counts": seen.get}

        appends.append(spark, work, add)

    stream = jobs.table_stream(spark, data_dir, "producer_log").filter(F.col("topic") == "RandomProducerAction")
    (stream.writeStream.option("checkpointLocation", f"{work}/_checkpoint").foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    return appends.read(spark, work, LOG_SCHEMA)


def action_counts(spark: SparkSession, work: str) -> list[dict[str, int]]:
    """Per batch of :func:`action_peek_counts`, its ``records`` and how many have each operation."""
    return [state["counts"] for state in appends.states(spark, work)]
