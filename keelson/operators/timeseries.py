"""Time-series queries over metric points: select, bucket, fill gaps, share and alert.

Buckets are aligned to the Unix epoch.  Gap filling builds the grid of buckets per
series with ``explode(sequence(...))`` over the distinct series (bounded by the range
and step, never by the data) and left-joins the bucket values onto it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window, functions as F


def epoch_seconds(when: str | datetime) -> int:
    """UTC epoch seconds of an ISO time (naive times are UTC)."""
    dt = datetime.fromisoformat(when) if isinstance(when, str) else when
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp())


def epoch_micros(when: str | datetime) -> int:
    """UTC epoch microseconds of an ISO time (naive times are UTC)."""
    dt = datetime.fromisoformat(when) if isinstance(when, str) else when
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def ts_lit(when: str | datetime) -> Column:
    """A timestamp literal, exact to the microsecond."""
    return F.timestamp_micros(F.lit(epoch_micros(when)))


def _utc_date(when: str | datetime) -> Column:
    return F.lit(datetime.fromtimestamp(epoch_seconds(when), timezone.utc).date())


def series_filter(pts: DataFrame, measurement: str, field: str | None = None,
                  tag_equals: Mapping[str, str] | None = None, tag_regex: Mapping[str, str] | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Points of one measurement (and field) by time range, tag equality and tag regex (AND).

    A missing tag never matches.  The range is ``start <= ts < end``; points that have the
    column ``date``, the UTC date they are stored by, are read from the range's folders only.
    """
    cond = F.col("measurement") == measurement
    if field is not None:
        cond = cond & (F.col("field") == field)
    for k, v in (tag_equals or {}).items():
        cond = cond & F.coalesce(F.try_element_at("tags", F.lit(k)) == F.lit(v), F.lit(False))
    for k, p in (tag_regex or {}).items():
        cond = cond & F.coalesce(F.try_element_at("tags", F.lit(k)).rlike(p), F.lit(False))
    if start is not None:
        cond = cond & (F.col("ts") >= ts_lit(start))
        if "date" in pts.columns:
            cond = cond & (F.col("date") >= _utc_date(start))
    if end is not None:
        cond = cond & (F.col("ts") < ts_lit(end))
        if "date" in pts.columns:
            cond = cond & (F.col("date") <= _utc_date(end))
    return pts.filter(cond)


def tag(name: str) -> Column:
    return F.try_element_at("tags", F.lit(name))


def bucket_start(ts: str, every: str) -> Column:
    return F.window(F.col(ts), every).start


def bucket_stats(pts: DataFrame, every: str, group: Column, group_name: str) -> DataFrame:
    """Per bucket and group: n, mean, sum, max, exact median and last value.

    ``last`` is the value of the point with the largest ``ts_ns`` (ties: larger value).
    The exact median interpolates the two middle values of an even count.
    """
    v = F.col("value")
    return (pts.groupBy(bucket_start("ts", every).alias("bucket_start"), group.alias(group_name))
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.sum(v).alias("sum"), F.max(v).alias("max"),
                 F.percentile(v, 0.5).alias("median"), F.max_by(v, F.struct("ts_ns", "value")).alias("last")))


def bucket_means(pts: DataFrame, every: str, series: Column, series_name: str) -> DataFrame:
    return pts.groupBy(series.alias(series_name), bucket_start("ts", every).alias("bucket_start")).agg(
        F.avg("value").alias("value"))


def bucket_medians(pts: DataFrame, every: str, series: Column, series_name: str) -> DataFrame:
    return pts.groupBy(series.alias(series_name), bucket_start("ts", every).alias("bucket_start")).agg(
        F.percentile("value", 0.5).alias("value"), F.count("value").alias("n"))


def bucket_grid(values: DataFrame, series_name: str, start: str, end: str, step_seconds: int) -> DataFrame:
    """Every bucket of ``[start, end)`` for each series present, with its value or null."""
    s, e = epoch_seconds(start), epoch_seconds(end)
    last = s + ((e - s - 1) // step_seconds) * step_seconds
    grid = (values.select(series_name).distinct()
            .select(series_name, F.explode(F.sequence(F.lit(s), F.lit(last), F.lit(step_seconds))).alias("__b"))
            .select(series_name, F.timestamp_seconds("__b").alias("bucket_start")))
    return grid.join(values, [series_name, "bucket_start"], "left")


def in_range(values: DataFrame, start: str, end: str, col: str = "bucket_start") -> DataFrame:
    return values.filter((F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end)))


def fill_previous(grid: DataFrame, series_name: str, value: str = "value") -> DataFrame:
    """Empty buckets take the latest earlier non-empty bucket value; leading gaps stay null.

    The window is per series over its grid, whose size is bounded by the range.
    """
    w = Window.partitionBy(series_name).orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return grid.withColumn(value, F.last(value, ignorenulls=True).over(w))


def fill_zero(grid: DataFrame, value: str = "value") -> DataFrame:
    return grid.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))


def fill_linear(grid: DataFrame, series_name: str, value: str = "value") -> DataFrame:
    """Empty buckets between two non-empty ones take the straight line between them."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.unix_micros("bucket_start").alias("b"), F.col(value).alias("v")))
    # Both neighbours come from running frames (ascending, then descending), which Spark
    # evaluates in one pass; an unbounded-following frame would be quadratic per series.
    before = Window.partitionBy(series_name).orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(series_name).orderBy(F.col("bucket_start").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    g = grid.withColumn("__p", F.last(known, ignorenulls=True).over(before)).withColumn(
        "__n", F.last(known, ignorenulls=True).over(after))
    b = F.unix_micros("bucket_start")
    interp = F.col("__p.v") + (F.col("__n.v") - F.col("__p.v")) * (b - F.col("__p.b")) / (F.col("__n.b") - F.col("__p.b"))
    return g.withColumn(value, F.when(F.col(value).isNotNull(), F.col(value))
                        .when(F.col("__p").isNotNull() & F.col("__n").isNotNull(), interp)).drop("__p", "__n")


def current_share(means: DataFrame, series_name: str) -> DataFrame:
    """Each series' latest non-empty bucket value and its share of the sum over series.

    The total is a scalar subquery: Spark computes the single value once and hands it to
    every task, so neither a join nor a single-task window is needed.
    """
    latest = (means.filter(F.col("value").isNotNull()).groupBy(series_name)
              .agg(F.max_by(F.struct("bucket_start", "value"), "bucket_start").alias("l"))
              .select(series_name, "l.bucket_start", F.col("l.value").alias("current")))
    total = latest.agg(F.sum("current")).scalar()
    return latest.select(series_name, "bucket_start", "current",
                         F.when(total != 0, F.col("current") / total).alias("share"))


def threshold_alert(bucket_values: DataFrame, first_eval: str, last_eval: str, every_seconds: int,
                    lookback_seconds: int, threshold: float) -> DataFrame:
    """Alert state at each evaluation time from the mean of recent non-empty buckets.

    At time t the buckets starting in ``[t - lookback, t)`` count; ``alerting`` when
    their mean exceeds the threshold, ``ok`` otherwise, ``no_data`` when there are none.
    Each bucket is sent to the (at most lookback / every) evaluation times that see it,
    so the work is linear in the buckets; the evaluation grid comes from the parameters.
    """
    s, e = epoch_seconds(first_eval), epoch_seconds(last_eval)
    n_hits = lookback_seconds // every_seconds + 1
    b = F.unix_seconds("bucket_start")
    hits = (bucket_values.filter(F.col("value").isNotNull())
            .select("value", b.alias("__b"),
                    F.explode(F.sequence(F.lit(0), F.lit(n_hits - 1))).alias("__i"))
            .withColumn("__t", F.lit(s) + (F.floor((F.col("__b") - F.lit(s)) / F.lit(every_seconds)) + 1 + F.col("__i")) * F.lit(every_seconds))
            .filter((F.col("__t") > F.col("__b")) & (F.col("__t") - F.col("__b") <= F.lit(lookback_seconds))
                    & (F.col("__t") >= F.lit(s)) & (F.col("__t") <= F.lit(e)))
            .groupBy("__t").agg(F.count(F.lit(1)).alias("buckets"), F.avg("value").alias("avg_value")))
    spark = bucket_values.sparkSession
    evals = spark.range(s, e + 1, every_seconds).select(F.col("id").alias("__t"))
    out = evals.join(hits, "__t", "left")
    state = (F.when(F.coalesce(F.col("buckets"), F.lit(0)) == 0, F.lit("no_data"))
             .when(F.col("avg_value") > F.lit(threshold), F.lit("alerting")).otherwise(F.lit("ok")))
    return out.select(F.timestamp_seconds("__t").alias("eval_time"),
                      F.coalesce(F.col("buckets"), F.lit(0)).cast("int").alias("buckets"),
                      F.when(F.coalesce(F.col("buckets"), F.lit(0)) > 0, F.col("avg_value")).alias("avg_value"),
                      state.alias("state"))
