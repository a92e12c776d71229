"""Tables that change row by row, kept in places so that a change rewrites only the places it falls into.

A row's place follows from its table and key.  Each change is one append (see
:mod:`keelson.sources.appends`) with the new contents of the places that it touches; the append's state
says which append holds each place now.  A stop at any point leaves the table as it was, readers
keep the version that they began with, and of two writers the later one starts again.  Contents that
a later append has replaced stay on storage until they are cleared away.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson import files
from keelson.session import work_dir
from keelson.sources import appends
from keelson.sources.stores import kept


def _contents(spark: SparkSession, folder: str, schema: str, held: dict[str, int]) -> DataFrame:
    columns = f"{schema}, place string"
    if not held:
        return spark.createDataFrame([], columns)
    paths = [f"{appends.path_of(folder, number)}/{place}" for place, number in held.items()]
    rows = spark.read.schema(columns).option("basePath", folder).parquet(*paths)
    return rows.drop("append")


def read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows as the last change left them; none before the first."""
    _, state = appends.state_of(spark, folder)
    return _contents(spark, folder, schema, state.get("held", {})).drop("place")


def change(rows: DataFrame, folder: str, schema: str, table: str, keys: Sequence[str],
           merge: Callable[[DataFrame], DataFrame], places: int = 16) -> None:
    """Adds ``rows`` to what ``folder`` holds; ``merge`` settles old and new rows of the same key.

    Each value of ``table`` has ``places`` places, a number that the first change fixes.  Choose it so that
    a place of the grown table is some hundred megabytes.
    """
    spark = rows.sparkSession
    fresh = kept(rows, work_dir(spark, "changes"))

    def write(path: str, state: dict) -> dict | None:
        count, number, held = state.get("places", places), state.get("number", 0) + 1, state.get("held", {})
        place = F.concat_ws("-", table, F.pmod(F.xxhash64(*keys), F.lit(count)).cast("string"))
        placed = fresh.withColumn("place", place)
        touched = [r["place"] for r in placed.select("place").distinct().collect()]
        if not touched:
            return None
        before = _contents(spark, folder, schema, held).filter(F.col("place").isin(touched))
        after = merge(before.unionByName(placed).drop("place")).withColumn("place", place)
        kept(after, path, ["place"])
        written = [n for n in files.names(spark, path) if n.startswith("place=")]
        return {"places": count, "number": number, "held": held | dict.fromkeys(written, number)}

    appends.append(spark, folder, write)
