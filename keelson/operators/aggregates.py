"""Keyed aggregations and log-to-table reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from keelson.operators import ordered


def reduce_by_key(df: DataFrame, key: str | Sequence[str], agg: Column) -> DataFrame:
    """Folds values per key with an associative built-in aggregate, e.g. ``sum``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(agg)


def integer_average(total: str, n: str) -> Column:
    """``total / n`` in integers, truncated toward zero; null when ``n`` is 0."""
    return F.when(F.col(n) > 0, F.expr(f"`{total}` div `{n}`")).cast("bigint")


def group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Integer average, sum, count, max and min of ``value`` per key.

    Rows with a null value count in no statistic; a key whose values are all null still
    gives a row, with ``n = 0``.
    """
    v = F.col(value)
    agg = df.groupBy(key).agg(F.sum(v).cast("bigint").alias("sum_age"), F.count(v).alias("n"),
                              F.max(v).alias("max_age"), F.min(v).alias("min_age"))
    return agg.select(key, integer_average("sum_age", "n").alias("average"),
                      "sum_age", "n", "max_age", "min_age")


def running_group_stats(df: DataFrame, key: str, value: str, order: Sequence[str],
                        chunk: Column) -> DataFrame:
    """The statistics of :func:`group_stats` after every row, in ``order`` per key."""
    out = ordered.running_stats(df, [key], order, chunk, value,
                                {"n": "n", "sum": "sum_age", "max": "max_age", "min": "min_age"})
    return out.withColumn("sum_age", F.col("sum_age").cast("bigint")).withColumn(
        "average", integer_average("sum_age", "n"))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  value: str = "value") -> DataFrame:
    """Reads a log as a table: the last record per key wins, then tombstones drop the key.

    ``max_by`` is combined map-side, so a hot key does not gather in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*[F.col(o) for o in order])).alias("r"))
    return last.select(*keys, "r.*").filter(F.col(value).isNotNull())
