"""Tables and logs that jobs write for others, and the store of metric points.

The point store is fed by a stream: new log files add their points, by measurement and UTC
date, and a stop between two steps neither loses nor repeats any.  Points of one line share a row, which
holds their tags once.  Readers see the latest record of each point and open only the folders that
their filters leave.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson import files
from keelson.functions.plan import in_even_parts
from keelson.session import checkpoint_root
from keelson.sources import metric_lines
from keelson.streaming import jobs

POINTS_SCHEMA = ("measurement string, date date, tag_entries array<struct<key:string,value:string>>, "
                 "fields array<struct<field:string,v_double:double,v_long:bigint,v_string:string>>, ts_ns bigint, "
                 "timestamp timestamp, partition int, offset bigint")
ROLLUP_KEYS = ["measurement", "tag_entries", "field", "hour_start"]


def kept(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` as a new table at ``path``, in a folder per value of ``by``, and reads it back.

    Rows of one folder go to few tasks, and those of a large folder to several, so that neither
    a crowd of small files nor a single long task arises.
    """
    rows = df.hint("rebalance", *[F.col(c) for c in by]) if by else df
    rows.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def point_store_of(spark: SparkSession, data_dir: str) -> str:
    """The session's point store for the metric log of a data folder."""
    version = files.version(spark, f"{data_dir}/metric_lines.parquet")
    name = hashlib.sha256(f"{data_dir}\n{version}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/points-{name}"


def add_points(log: DataFrame, store: str) -> None:
    """Adds the points of all records that came since the last call; ``log`` is a stream."""
    jobs.run_to_files(metric_lines.log_points(log), f"{store}/lines", f"{store}/lines-checkpoint",
                      partition_by=["measurement", "date"])


def read_lines(spark: SparkSession, store: str, field: str | None = None) -> DataFrame:
    """The stored lines with their ``date``; each (measurement, tags, field, ts_ns) is in one of them.  Other fields than ``field`` are left out."""
    every = lines = spark.read.schema(POINTS_SCHEMA).parquet(f"{store}/lines")
    if field is not None:
        lines = lines.withColumn("fields", F.filter("fields", lambda f: f["field"] == field)).filter(F.size("fields") > 0)
    return metric_lines.latest_lines(in_even_parts(lines, ["ts_ns", "measurement", "date", "tag_entries"], every))


def read_points(spark: SparkSession, store: str, field: str | None = None) -> DataFrame:
    """The stored points, one per (measurement, tags, field, ts_ns), with their ``date``; of one ``field`` if it is given."""
    return metric_lines.points_of(read_lines(spark, store, field))


def rollup(points: DataFrame) -> DataFrame:
    """Count, least, largest, mean and last value per series and ``hour_start`` of the numeric points."""
    v = F.col("value")
    numeric = metric_lines.with_value(points).filter(v.isNotNull())
    return numeric.groupBy(*ROLLUP_KEYS).agg(
        F.count(v).alias("n"), F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
        F.max_by(v, "ts_ns").alias("last_value"))


def add_rollups(spark: SparkSession, store: str) -> None:
    """Brings the stored hours up to date with the points added since the last call.

    Hours that got points, late ones included, are computed anew from the store, so the order in
    which points come makes no difference.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.timestamp_micros(F.expr("ts_ns div 1000"))).alias("hour_start")
        touched = batch.select("measurement", "date", hour).distinct()
        lines = batch.sparkSession.read.schema(POINTS_SCHEMA).parquet(f"{store}/lines").select("*", hour)
        lines = lines.join(F.broadcast(touched), ["measurement", "date", "hour_start"], "left_semi")
        lines = in_even_parts(lines, ["measurement", "tag_entries", "hour_start"])
        hours = rollup(metric_lines.points_of(metric_lines.latest_lines(lines, ["hour_start"])))
        (hours.withColumn("date", F.to_date("hour_start")).hint("rebalance", F.col("measurement"), F.col("date"))
         .write.mode("overwrite").partitionBy("measurement", "date").parquet(f"{store}/hours/batch_id={batch_id}"))

    new = spark.readStream.schema(POINTS_SCHEMA).parquet(f"{store}/lines")
    (new.writeStream.option("checkpointLocation", f"{store}/hours-checkpoint").foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())


def read_rollups(spark: SparkSession, store: str) -> DataFrame:
    """The stored hours, each as last computed."""
    values = ["n", "min_value", "max_value", "mean_value", "last_value"]
    schema = ("measurement string, date date, tag_entries array<struct<key:string,value:string>>, field string, "
              "hour_start timestamp, n bigint, min_value double, max_value double, mean_value double, last_value double, "
              "batch_id bigint")
    rows = spark.read.schema(schema).parquet(f"{store}/hours")
    return (rows.groupBy(*ROLLUP_KEYS, "date").agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
            .select("measurement", F.map_from_entries("tag_entries").alias("tags"), "field", "hour_start", "r.*"))
