"""Incremental extraction of a table by a (timestamp, id) cursor.

Each poll reads rows with ``ts > t OR (ts = t AND id > i)`` and ``ts < now``; inserts and
updates are seen, deletes are not.  The cursor filter is a plain predicate, so it is
pushed to the Parquet scan or, for a JDBC source, into the database query.  The next
cursor is ``max(struct(ts, id))`` of the rows emitted: one row reaches the driver.
"""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import Column, DataFrame, functions as F

from keelson.operators.timeseries import ts_lit
from keelson.sources import appends


def poll(table: DataFrame, ts: str, key: str, cursor: tuple, now: str) -> DataFrame:
    """Rows past ``cursor = (t, i)`` and strictly before ``now``."""
    t, i = cursor
    after = (F.col(ts) > ts_lit(t)) | ((F.col(ts) == ts_lit(t)) & (F.col(key) > F.lit(i)))
    return table.filter(after & (F.col(ts) < ts_lit(now)))


def next_cursor(rows: DataFrame, ts: str, key: str, cursor: tuple) -> tuple:
    """Largest (ts, id) emitted, else the old cursor."""
    r = rows.agg(F.max(F.struct(F.col(ts).alias("t"), F.col(key).alias("i"))).alias("c")).collect()[0]["c"]
    if r is None:
        return cursor
    t = r["t"]
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return (t.astimezone(timezone.utc).isoformat(), int(r["i"]))


def poll_new(table: DataFrame, ts: str, key: str, store: str, start: tuple, now: str) -> tuple[int, tuple]:
    """Adds to ``store`` the rows past the last poll's cursor (``start`` for the first) and before ``now``.

    Rows and cursor are stored in one step, so a stop neither repeats nor skips any.  Returns the
    number of the append and the cursor from which it read.
    """
    since = start

    def write(staged: str, state: dict) -> dict:
        nonlocal since
        since = tuple(state.get("cursor", start))
        poll(table, ts, key, since, now).write.parquet(staged)
        return {"cursor": next_cursor(table.sparkSession.read.schema(table.schema).parquet(staged), ts, key, since)}

    return appends.append(table.sparkSession, store, write), since


def row_json(rows: DataFrame) -> Column:
    """Each row as a JSON object, nulls written and timestamps in epoch milliseconds."""
    cols = [F.unix_millis(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in rows.dtypes]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
