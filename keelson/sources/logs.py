"""Keyed logs stored as tables: reading, de-duplicating replays, scanning and writing.

A log table has the columns of a broker dump:
``topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary``.
(topic, partition, offset) identifies a record; replayed copies of a record are identical.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keelson.functions.plan import in_even_parts
from keelson.functions.text import utf8
from keelson.operators import ordered
from keelson.sources import appends

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
RECORD_ID = ["topic", "partition", "offset"]
LOG_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
              "key binary, value binary")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): replayed copies count once."""
    return in_even_parts(log, RECORD_ID).dropDuplicates(RECORD_ID)


def with_text(log: DataFrame) -> DataFrame:
    """Adds ``key_text`` and ``value_text``, the UTF-8 text of key and value."""
    return log.withColumn("key_text", utf8(F.col("key"))).withColumn("value_text", utf8(F.col("value")))


def topics(log: DataFrame, names: Iterable[str]) -> DataFrame:
    """Records of the listed topics; the filter reaches the Parquet scan."""
    return log.filter(F.col("topic").isin(list(names)))


def topics_matching(log: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose name matches a regular expression."""
    return log.filter(F.col("topic").rlike(pattern))


def position_filter(positions: Mapping[tuple[str, int], int]) -> Column:
    """Rows at or past the committed next offset of their (topic, partition).

    Partitions without a committed position start at their earliest record.
    """
    out = F.lit(True)
    for (topic, partition), offset in sorted(positions.items()):
        here = (F.col("topic") == topic) & (F.col("partition") == int(partition))
        out = out & (~here | (F.col("offset") >= int(offset)))
    return out


def log_scan(log: DataFrame, topic_names: Iterable[str] | None = None,
             pattern: str | None = None,
             positions: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Reads a log from committed positions (or the earliest record), replays once."""
    df = log
    if topic_names is not None:
        df = topics(df, topic_names)
    if pattern is not None:
        df = topics_matching(df, pattern)
    if positions:
        df = df.filter(position_filter(positions))
    return distinct_records(df).select(*LOG_COLUMNS)


def next_positions(scanned: DataFrame) -> DataFrame:
    """Next offset to read per (topic, partition): one past the largest offset seen."""
    return scanned.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def keyed_records(df: DataFrame, topic: Column, key: Column, value: Column, order: Sequence[str] = (),
                  timestamp: Column | None = None, partitions: int = 10, extra: Sequence[Column] = ()) -> DataFrame:
    """Shapes rows into records for :func:`log_write`: ``topic, partition, timestamp, key, value``.

    Records of one key share a partition, and those without a key are spread over all by their
    value.  A null value stays a tombstone.  ``order`` names the columns that tell which record
    comes first, ``timestamp`` the record time (the time of writing if it is not given), and ``extra``
    what else to keep with the records.
    """
    key_b, value_b = key.cast("binary"), value.cast("binary")
    return df.select(topic.alias("topic"), F.pmod(F.hash(F.coalesce(key_b, value_b)), F.lit(partitions)).cast("int").alias("partition"),
                     (F.current_timestamp() if timestamp is None else timestamp).alias("timestamp"),
                     key_b.alias("key"), value_b.alias("value"), F.struct(F.lit(0), *order).alias("order"), *extra)


def log_write(records: DataFrame, path: str, writer: str | None = None, batch_id: int = 0) -> int | None:
    """Appends records to the log at ``path`` and returns the number of the append.

    ``records`` has ``topic, partition, timestamp, key, value`` and ``order``; other columns are
    kept beside them.  Offsets continue those of each topic and partition without gaps, in the order
    of ``order``, then key and value.  They are assigned in parallel, also within one partition.

    The records appear all at once, together with the offsets that come next, so a stop leaves the
    log as it was.  A ``writer`` that sends its batches under ascending ids may send one again: what
    the log already has is not written twice, and None is returned.
    """
    spark = records.sparkSession
    numbered = ordered.numbered(records, ["topic", "partition"], ["order", "key", "value"], "__rank")

    def write(staged: str, state: dict) -> dict | None:
        writers = state.get("writers", {})
        if writer is not None and writers.get(writer, -1) >= batch_id:
            return None
        ends = {(t, p): n for t, p, n in state.get("next", [])}
        base = spark.createDataFrame([(t, p, n) for (t, p), n in ends.items()], "topic string, partition int, __base long")
        out = numbered.join(F.broadcast(base), ["topic", "partition"], "left").withColumn(
            "offset", F.col("__rank") - 1 + F.coalesce("__base", F.lit(0)))
        extra = [c for c in records.columns if c not in (*LOG_COLUMNS, "order")]
        out.select("topic", "partition", "offset", "timestamp", "key", "value", *extra).write.parquet(staged)
        ends |= {(r["topic"], r["partition"]): r["next_offset"] for r in next_positions(spark.read.parquet(staged)).collect()}
        return {"next": [[t, p, n] for (t, p), n in sorted(ends.items())],
                "writers": writers | ({writer: batch_id} if writer is not None else {})}

    return appends.append(spark, path, write)


def forward(spark: SparkSession, store: str, schema, path: str, writer: str,
            records: Callable[[DataFrame], DataFrame]) -> None:
    """Sends to the log at ``path`` every append of ``store`` that it does not have yet, each once."""
    sent = appends.state_of(spark, path)[1].get("writers", {}).get(writer, 0)
    for n in appends.numbers(spark, store):
        if n > sent:
            log_write(records(appends.read(spark, store, schema, n)), path, writer, n)


def read_log(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """The log written by :func:`log_write`, for :func:`log_scan` and all other readers of logs.

    ``extra`` declares columns that were kept beside the records.
    """
    return appends.read(spark, path, LOG_SCHEMA + (f", {extra}" if extra else ""))


def scan_new_records(log: DataFrame, store: str, start: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Records of ``log`` that no earlier call handed to ``store``.

    The first call begins at ``start`` (the earliest record for partitions without a position).  The
    records are kept in ``store`` together with the positions that follow them, so the next call goes
    on from there without loss or repeats, wherever this one stopped.
    """
    spark = log.sparkSession

    def write(staged: str, state: dict) -> dict:
        positions = {(t, p): n for t, p, n in state["positions"]} if state else dict(start or {})
        log_scan(log, positions=positions).write.parquet(staged)
        for r in next_positions(spark.read.schema(LOG_SCHEMA).parquet(staged)).collect():
            positions[r["topic"], r["partition"]] = r["next_offset"]
        return {"positions": [[t, p, n] for (t, p), n in sorted(positions.items())]}

    return appends.read(spark, store, LOG_SCHEMA, appends.append(spark, store, write))


def log_head(log: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct records by offset, then partition, ranked 1..n.

    Replayed copies are identical, so the first ``n`` distinct records lie within the
    first ``m`` raw rows as soon as those hold ``n`` distinct records.  ``m`` starts at
    ``n`` and doubles until they do (or the log is exhausted); each probe is a per-task
    top-``m`` with a merge of at most ``m`` rows per task, so the log is never shuffled
    whole, and only a row count reaches the driver.
    """
    order = ["offset", "partition", "topic"]
    m = max(int(n), 1)
    while True:
        probe = log.orderBy(*order).limit(m)
        got = probe.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(*RECORD_ID).alias("distinct")).first()
        if got["distinct"] >= n or got["rows"] < m:
            break
        m *= 2
    head = distinct_records(log.orderBy(*order).limit(m))
    top = head.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(*LOG_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))
