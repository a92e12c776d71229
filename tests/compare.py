"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["producer_log", "change_log", "metric_lines", "container_logs", "jmx_readings", "jmx_rules",
          "team_rows", "member_rows"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def _coarse(x):
    if isinstance(x, float):
        return ("f", f"{x:.6g}")
    if isinstance(x, tuple):
        return ("t", tuple(_coarse(y) for y in x))
    return (type(x).__name__, str(x))


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def same_multiset(a, b):
    """Equal as multisets of rows; doubles may differ in the last digits (summation order)."""
    if len(a) != len(b):
        return False
    sa = sorted(a, key=lambda r: tuple(_coarse(x) for x in r))
    sb = sorted(b, key=lambda r: tuple(_coarse(x) for x in r))
    return all(_close(x, y) for x, y in zip(sa, sb))
