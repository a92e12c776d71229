"""Container log documents: ingest, filtering of the shipper's own logs, storage, reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from keelson.operators.timeseries import ts_lit

SHIPPER_IMAGE = "^logstash"


def ingest(docs: DataFrame, drop_image: str = SHIPPER_IMAGE) -> DataFrame:
    """Documents whose image does not match ``drop_image``; a missing image is kept."""
    keep = ~F.coalesce(F.col("docker.image").rlike(drop_image), F.lit(False))
    return docs.filter(keep).select("doc_id", "ts", F.col("docker.name").alias("container_name"),
                                    F.col("docker.image").alias("container_image"), "stream", "message")


def recent(docs: DataFrame, start: str, end: str, n: int = 500) -> DataFrame:
    """Up to ``n`` documents with ``start <= ts < end``, newest first, then by id.

    ``orderBy().limit()`` runs as a per-task top-n and a merge of at most ``n`` rows per
    task; the rank is computed over those ``n`` rows only.
    """
    in_range = docs.filter((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end)))
    top = in_range.orderBy(F.col("ts").desc(), F.col("doc_id").asc()).limit(n)
    w = Window.orderBy(F.col("ts").desc(), F.col("doc_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "ts",
                      F.col("docker.name").alias("container_name"), F.col("docker.image").alias("container_image"),
                      "message")
