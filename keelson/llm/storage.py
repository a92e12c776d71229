"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keelson.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    The result no longer depends on earlier stages, so a lost executor costs only the
    tasks that ran on it.  Each call writes to a new folder.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``keys``, a table of a few numbers per row, marked for broadcast if it has at most
    ``most`` rows; larger ones are joined by shuffling both sides."""
    return F.broadcast(keys) if keys.count() <= most else keys
