"""Structured Streaming runners: log files as streams, checkpointed sinks and tables
kept up to date from update-mode aggregates.

Every job writes its checkpoint and output under one folder, so stopping and starting it
again with the same folder resumes where it stopped: file sinks are exactly-once, and the
``foreachBatch`` writers are idempotent per batch id.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson import files
from keelson.sources.logs import LOG_SCHEMA

#: Spark sorts the rows of a task by folder before it writes them, unless it may keep so many files open.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def log_stream(spark: SparkSession, path: str, max_files: int | None = None,
               name_glob: str | None = None) -> DataFrame:
    """A log stored as Parquet files in a folder, read as a stream of records.

    ``name_glob`` picks the files of one log when a folder holds several tables.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Logs written by this library hold a folder per append.
    reader = reader.option("pathGlobFilter", name_glob) if name_glob else reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The log ``<name>.parquet`` of a data folder, one file or a folder of part files, as a stream."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_folder(spark, path):
        return log_stream(spark, path, max_files)
    return log_stream(spark, data_dir, max_files, name_glob=f"{name}.parquet")


def run_to_files(df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, once: bool = True):
    """Appends a stream to files (exactly-once with the checkpoint).

    Up to 100 folders a task are written side by side, so that no task holds all its rows to sort them.
    """
    w = df.writeStream.format(fmt).option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "100")
    try:
        q = w.start()
        if once:
            q.awaitTermination()
    finally:
        conf.set(_OPEN_FILES, before)
    return q


def upsert_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each batch's updated rows under its batch id.

    A replayed batch overwrites its own folder, so it is written once in effect.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}")))
    return write


def run_updates(df: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Runs an update-mode aggregate, storing changed rows per batch."""
    q = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert_writer(out)))
    q = q.trigger(availableNow=True) if once else q.trigger(processingTime="2 seconds")
    started = q.start()
    if once:
        started.awaitTermination()
    return started


def read_updates_table(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The table kept by :func:`run_updates`: the latest row per key across batches."""
    rows = spark.read.parquet(out)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select(*keys, "r.*"))
