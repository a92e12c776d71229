"""Jobs over the metric log (``metric_lines``), management-bean readings and their
points: copies, routing, counts, point storage and the dashboard and alert queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.functions.text import first_token, utf8, window_key
from keelson.operators import timeseries as ts
from keelson.operators import windows
from keelson.operators.transforms import branch
from keelson.sources import container_logs, jmx, metric_lines, stores
from keelson.sources.logs import distinct_records, log_head as _log_head, read_table
from keelson.streaming.jobs import table_stream

DAYS_START, DAYS_END = "2026-03-02T00:00:00", "2026-03-05T00:00:00"
BRANCHES = ("telegraf-length-divisible-by-3", "telegraf-length-divisible-by-5",
            "telegraf-length-divisible-by-neither-3-nor-5")


def metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_lines")


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(metric_log(spark, data_dir)).withColumn("value_text", utf8(F.col("value")))


def stored_lines(spark: SparkSession, data_dir: str, store: str | None = None, field: str | None = None) -> DataFrame:
    """The points of the metric log, or those of one field, by line, read from the point store after adding what is new in the log.

    The store serves all panels of a session unless ``store`` names a lasting one.
    """
    store = store or stores.point_store_of(spark, data_dir)
    stores.add_points(table_stream(spark, data_dir, "metric_lines"), store)
    return stores.read_lines(spark, store, field)


def stored_points(spark: SparkSession, data_dir: str, store: str | None = None, field: str | None = None) -> DataFrame:
    """As :func:`stored_lines`, with one row per point."""
    return metric_lines.points_of(stored_lines(spark, data_dir, store, field))


def point_values(spark: SparkSession, data_dir: str, field: str | None = None) -> DataFrame:
    """Stored points, or those of one field, with ``value`` as a double."""
    return metric_lines.with_value(stored_points(spark, data_dir, field=field))


def jmx_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return jmx.readings_to_points(read_table(spark, data_dir, "jmx_readings"),
                                  read_table(spark, data_dir, "jmx_rules"))


# ---------------------------------------------------------------- the metric log as a stream

def log_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records of the metric log by offset, then partition."""
    return _log_head(metric_log(spark, data_dir), n)


def partition_prefixed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value prefixed by the number of the log partition that carried it."""
    r = metric_records(spark, data_dir)
    return r.select("partition", "offset", "key",
                    F.concat(F.col("partition").cast("string"), F.lit(" "), F.col("value_text")).alias("value"))


def first_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per first token (the measurement name) over all time."""
    r = metric_records(spark, data_dir)
    return r.groupBy(first_token(F.col("value_text")).alias("token")).agg(F.count(F.lit(1)).alias("count"))


def first_token_window_count(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Records per first token in tumbling windows of record time, keyed by token and window."""
    r = metric_records(spark, data_dir).withColumn("token", first_token(F.col("value_text")))
    c = windows.windowed_count(r, ["token"], "timestamp", size)
    return c.withColumn("window_key", window_key(F.col("token"), F.col("window_start"), F.col("window_end")))


def length_branches(df: DataFrame, text: str = "value_text") -> DataFrame:
    n = F.length(F.col(text))
    return branch(df, [(BRANCHES[0], n % 3 == 0), (BRANCHES[1], n % 5 == 0)], default=BRANCHES[2])


def length_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line routed to the first branch its length matches: by 3, else by 5, else neither."""
    return length_branches(metric_records(spark, data_dir)).select("partition", "offset", "branch")


# ---------------------------------------------------------------- points

def metric_point_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed points, one per field, stored by measurement and date.

    Passing the same ``store`` again adds only what came since.
    """
    return stored_points(spark, data_dir, store).select(*metric_lines.POINT_COLUMNS)


def metric_rollup_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Hourly statistics per series, for dashboards over long ranges, kept next to the points."""
    store = store or stores.point_store_of(spark, data_dir)
    stores.add_points(table_stream(spark, data_dir, "metric_lines"), store)
    stores.add_rollups(spark, store)
    return stores.read_rollups(spark, store)


def points_to_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points rendered back to line-protocol text."""
    return metric_lines.to_lines(stored_lines(spark, data_dir))


def container_health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU load and log output of each container image, minute by minute.

    A minute with only points or only documents gives a row too.
    """
    image = F.col("container_image")
    minute = ts.bucket_start("ts", "1 minute").alias("bucket_start")
    load = (_container_cpu(spark, data_dir).select(ts.tag("container_image").alias("container_image"), "ts", "value")
            .filter(image.isNotNull()).groupBy(image, minute)
            .agg(F.avg("value").alias("mean_cpu"), F.max("value").alias("max_cpu")))
    output = (container_logs.ingest(read_table(spark, data_dir, "container_logs")).filter(image.isNotNull())
              .groupBy(image, minute).agg(F.count(F.lit(1)).alias("logs"),
                                          F.count_if(F.col("stream") == "stderr").alias("stderr_logs")))
    return load.join(output, ["container_image", "bucket_start"], "full").select(
        "container_image", "bucket_start", "mean_cpu", "max_cpu",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("logs", "stderr_logs")])


def tag_values(spark: SparkSession, data_dir: str, measurement: str = "docker_container_cpu",
               key: str = "container_image") -> DataFrame:
    """Distinct values of one tag within one measurement."""
    p = point_values(spark, data_dir).filter(F.col("measurement") == measurement)
    return p.select(ts.tag(key).alias("value")).filter(F.col("value").isNotNull()).distinct()


def series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container CPU of images under ``vendor/`` over six hours."""
    p = ts.series_filter(point_values(spark, data_dir, "usage_percent"), "docker_container_cpu", "usage_percent",
                         {"cpu": "cpu-total"}, {"container_image": "^vendor/"},
                         "2026-03-03T00:00:00", "2026-03-03T06:00:00")
    return p.select("tags", "ts_ns", "ts", "value")


def _container_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.series_filter(point_values(spark, data_dir, "usage_percent"), "docker_container_cpu", "usage_percent", {"cpu": "cpu-total"})


def bucket_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and image: n, mean, sum, max, exact median and last container CPU."""
    return ts.bucket_stats(_container_cpu(spark, data_dir), "1 minute", ts.tag("container_image"), "container_image")


def approx_bucket_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per minute and image, an approximate median of container CPU with rank error 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group instead of every value.
    """
    p = _container_cpu(spark, data_dir)
    return (p.groupBy(ts.bucket_start("ts", "1 minute").alias("bucket_start"), ts.tag("container_image").alias("container_image"))
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("approx_median"), F.count("value").alias("n")))


def approx_distinct_containers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per measurement and hour, an estimate of the distinct containers reporting."""
    p = point_values(spark, data_dir).withColumn("container", ts.tag("container_name")).filter(F.col("container").isNotNull())
    return (p.groupBy("measurement", ts.bucket_start("ts", "1 hour").alias("hour_start"))
            .agg(F.approx_count_distinct("container", rsd).cast("bigint").alias("containers")))


def _mem_means(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ts.series_filter(point_values(spark, data_dir, "usage_percent"), "docker_container_mem", "usage_percent",
                         start=DAYS_START, end=DAYS_END)
    p = p.withColumn("container_name", ts.tag("container_name")).filter(F.col("container_name").isNotNull())
    return ts.bucket_means(p, "1 minute", F.col("container_name"), "container_name")


def fill_null_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute of three days per container, with its mean memory use or null."""
    g = ts.bucket_grid(_mem_means(spark, data_dir), "container_name", DAYS_START, DAYS_END, 60)
    return g.select("container_name", "bucket_start", "value")


def fill_previous_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """As fill_null_buckets, carrying the last known mean into empty minutes."""
    g = ts.bucket_grid(_mem_means(spark, data_dir), "container_name", DAYS_START, DAYS_END, 60)
    return ts.fill_previous(g, "container_name").select("container_name", "bucket_start", "value")


def fill_zero_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """As fill_null_buckets, showing empty minutes as zero."""
    g = ts.bucket_grid(_mem_means(spark, data_dir), "container_name", DAYS_START, DAYS_END, 60)
    return ts.fill_zero(g).select("container_name", "bucket_start", "value")


def fill_linear_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """As fill_null_buckets, bridging inner gaps with a straight line."""
    g = ts.bucket_grid(_mem_means(spark, data_dir), "container_name", DAYS_START, DAYS_END, 60)
    return ts.fill_linear(g, "container_name").select("container_name", "bucket_start", "value")


def container_cpu_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean container CPU per image per minute over twelve hours, every minute shown."""
    start, end = "2026-03-03T00:00:00", "2026-03-03T12:00:00"
    p = ts.series_filter(_container_cpu(spark, data_dir), "docker_container_cpu", start=start, end=end)
    p = p.withColumn("container_image", ts.tag("container_image")).filter(F.col("container_image").isNotNull())
    means = ts.bucket_means(p, "1 minute", F.col("container_image"), "container_image")
    return ts.bucket_grid(means, "container_image", start, end, 60).select(
        "container_image", "bucket_start", F.col("value").alias("mean"))


def current_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest received-bytes mean per container and its share of the total (a pie panel)."""
    p = ts.series_filter(point_values(spark, data_dir, "rx_bytes"), "docker_container_net", "rx_bytes")
    p = p.withColumn("container_name", ts.tag("container_name")).filter(F.col("container_name").isNotNull())
    means = ts.bucket_means(p, "1 minute", F.col("container_name"), "container_name")
    return ts.current_share(means, "container_name")


def cpu_threshold_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 60 s, alert when the mean of the last 5 min of 10 s host-CPU means exceeds 10."""
    p = ts.series_filter(point_values(spark, data_dir, "usage_user"), "cpu", "usage_user")
    buckets = p.groupBy(ts.bucket_start("ts", "10 seconds").alias("bucket_start")).agg(F.avg("value").alias("value"))
    return ts.threshold_alert(buckets, "2026-03-02T00:05:00", "2026-03-03T00:00:00", 60, 300, 10.0)


# ---------------------------------------------------------------- management beans

def jmx_point_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management-bean readings turned into metric points by the rules table."""
    return jmx_points(spark, data_dir)


def broker_request_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median broker request time per request type per minute, last value carried forward."""
    p = jmx_points(spark, data_dir).filter((F.col("measurement") == "broker_request") & (F.col("field") == "TotalTimeMs_Mean"))
    p = ts.in_range(p, DAYS_START, DAYS_END, "ts").withColumn("request", ts.tag("request"))
    med = ts.bucket_medians(p, "1 minute", F.col("request"), "request").drop("n")
    g = ts.bucket_grid(med, "request", DAYS_START, DAYS_END, 60)
    return ts.fill_previous(g, "request").select("request", "bucket_start", "value")


def gc_time_median_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median garbage-collection time per collector per minute."""
    p = jmx_points(spark, data_dir).filter((F.col("measurement") == "jvm_gc") & (F.col("field") == "CollectionTime"))
    med = ts.bucket_medians(p, "1 minute", ts.tag("name"), "name")
    return med.select("name", "bucket_start", F.col("value").alias("median"), "n")


def consumer_rate_by_client_panel(spark: SparkSession, data_dir: str, client_regex: str = "-0$") -> DataFrame:
    """Mean consumer fetch rate per minute for clients whose id matches a regex."""
    p = jmx_points(spark, data_dir).filter((F.col("measurement") == "consumer_fetch") & (F.col("field") == "bytes-consumed-rate"))
    p = p.withColumn("client_id", ts.tag("client-id")).filter(F.coalesce(F.col("client_id").rlike(client_regex), F.lit(False)))
    return (p.groupBy("client_id", ts.bucket_start("ts", "1 minute").alias("bucket_start"))
            .agg(F.avg("value").alias("mean"), F.count("value").alias("n")))
