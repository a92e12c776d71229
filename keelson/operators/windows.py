"""Event-time windows, lateness and batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from keelson.operators import ordered


def windowed_count(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                   slide: str | None = None) -> DataFrame:
    """Counts per key in epoch-aligned tumbling (or hopping, with ``slide``) windows.

    A window holds times ``start <= t < start + size``; with a slide smaller than the
    size a record counts in every window containing it.
    """
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return (df.groupBy(*[F.col(k) for k in keys], w.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))


def late_records(log: DataFrame, grace_seconds: float, chunk_size: int = 1_000_000) -> DataFrame:
    """Records more than ``grace_seconds`` behind the newest earlier time of their partition.

    ``max_seen`` is the largest timestamp among records of the same (topic, partition)
    with a smaller offset.  The running maximum is computed per chunk of offsets and
    combined, so a large partition is not held by one task.
    """
    with_max = ordered.max_before(log, ["topic", "partition"], ["offset"],
                                  ordered.offset_chunk(F.col("offset"), chunk_size), "timestamp", "max_seen")
    lateness = (F.unix_micros(F.col("max_seen")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (with_max.filter(F.col("max_seen").isNotNull() & (lateness > F.lit(float(grace_seconds))))
            .select("topic", "partition", "offset", "timestamp", "max_seen", lateness.alias("lateness_s")))
