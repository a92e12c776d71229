"""Order-dependent computations per key that stay parallel when one key is hot.

A window partitioned by key alone puts every row of a key into one task; in the logs
handled here one entity id, container or log partition can hold a large share of all
rows.  Each helper therefore splits a key's ordered rows into *chunks* (a coarse,
order-preserving run such as a million rows or ``offset div 1e6``),
works inside each (key, chunk) in parallel, and combines the chunks with a small
prefix pass over one pre-aggregated row per (key, chunk).  The result is exactly what
the plain per-key window gives.

Null key values form a group of their own: keys are normalised to (is-null flag,
value-or-default) pairs, so the windows and the joins use the same plain columns and
Spark can reuse one hash partitioning for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from keelson.session import checkpoint_root, work_dir

_PREFIX = "__ord_"


def _default_for(dt: T.DataType) -> Column:
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, T.BinaryType):
        return F.lit(b"")
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dt)
    if isinstance(dt, T.DateType):
        return F.lit("1970-01-01").cast("date")
    return F.lit(None).cast(dt)


def _normalise(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    cols: list[str] = []
    out = df
    for i, k in enumerate(keys):
        dt = df.schema[k].dataType
        nn, vv = f"{_PREFIX}kn{i}", f"{_PREFIX}kv{i}"
        out = out.withColumn(nn, F.col(k).isNull()).withColumn(vv, F.coalesce(F.col(k), _default_for(dt)))
        cols += [nn, vv]
    return out, cols


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_PREFIX)])


def running_stats(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  value: str, names: dict[str, str]) -> DataFrame:
    """Adds count, sum, max and min of ``value`` over each key's rows up to this row.

    ``names`` maps ``n``, ``sum``, ``max`` and ``min`` to output column names.  Rows with
    a null value count in no statistic.  ``chunk`` must not decrease along ``order``.
    """
    base, kc = _normalise(df.withColumn(f"{_PREFIX}c", chunk), keys)
    ck = kc + [f"{_PREFIX}c"]
    v = F.col(value)
    w_in = Window.partitionBy(*ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = (base.withColumn(f"{_PREFIX}n", F.count(v).over(w_in))
             .withColumn(f"{_PREFIX}s", F.sum(v).over(w_in))
             .withColumn(f"{_PREFIX}x", F.max(v).over(w_in))
             .withColumn(f"{_PREFIX}m", F.min(v).over(w_in)))
    totals = base.groupBy(*ck).agg(F.count(v).alias("cn"), F.sum(v).alias("cs"),
                                  F.max(v).alias("cx"), F.min(v).alias("cm"))
    w_prev = Window.partitionBy(*kc).orderBy(f"{_PREFIX}c").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*ck, F.sum("cn").over(w_prev).alias(f"{_PREFIX}bn"),
                           F.sum("cs").over(w_prev).alias(f"{_PREFIX}bs"),
                           F.max("cx").over(w_prev).alias(f"{_PREFIX}bx"),
                           F.min("cm").over(w_prev).alias(f"{_PREFIX}bm"))
    j = inner.join(prefix, ck, "left")
    s_in, s_b = F.col(f"{_PREFIX}s"), F.col(f"{_PREFIX}bs")
    out = (j.withColumn(names["n"], F.col(f"{_PREFIX}n") + F.coalesce(F.col(f"{_PREFIX}bn"), F.lit(0)))
           .withColumn(names["sum"], F.when(s_in.isNull() & s_b.isNull(), F.lit(None))
                       .otherwise(F.coalesce(s_in, F.lit(0)) + F.coalesce(s_b, F.lit(0))))
           .withColumn(names["max"], F.greatest(F.col(f"{_PREFIX}x"), F.col(f"{_PREFIX}bx")))
           .withColumn(names["min"], F.least(F.col(f"{_PREFIX}m"), F.col(f"{_PREFIX}bm"))))
    return _drop_internal(out)


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               value: str, name: str) -> DataFrame:
    """Adds the largest ``value`` among each key's rows strictly before this row."""
    base, kc = _normalise(df.withColumn(f"{_PREFIX}c", chunk), keys)
    ck = kc + [f"{_PREFIX}c"]
    w_in = Window.partitionBy(*ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumn(f"{_PREFIX}x", F.max(value).over(w_in))
    totals = base.groupBy(*ck).agg(F.max(value).alias("cx"))
    w_prev = Window.partitionBy(*kc).orderBy(f"{_PREFIX}c").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*ck, F.max("cx").over(w_prev).alias(f"{_PREFIX}bx"))
    out = inner.join(prefix, ck, "left").withColumn(
        name, F.greatest(F.col(f"{_PREFIX}x"), F.col(f"{_PREFIX}bx")))
    return _drop_internal(out)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                 cols: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``, a struct of ``cols`` from the previous row of the same key.

    Null on each key's first row.
    """
    base, kc = _normalise(df.withColumn(f"{_PREFIX}c", chunk), keys)
    ck = kc + [f"{_PREFIX}c"]
    payload = F.struct(*[F.col(c) for c in cols])
    w_in = Window.partitionBy(*ck).orderBy(*order)
    inner = (base.withColumn(f"{_PREFIX}rn", F.row_number().over(w_in))
             .withColumn(f"{_PREFIX}p", F.lag(payload).over(w_in)))
    lasts = base.groupBy(*ck).agg(F.max_by(payload, F.struct(*[F.col(o) for o in order])).alias("cl"))
    w_c = Window.partitionBy(*kc).orderBy(f"{_PREFIX}c")
    prefix = lasts.select(*ck, F.lag("cl").over(w_c).alias(f"{_PREFIX}b"))
    out = inner.join(prefix, ck, "left").withColumn(
        name, F.when(F.col(f"{_PREFIX}rn") == 1, F.col(f"{_PREFIX}b")).otherwise(F.col(f"{_PREFIX}p")))
    return _drop_internal(out)


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               name: str) -> DataFrame:
    """Adds the 1-based position of each row within its key by ``order``.

    With no keys this numbers the whole table; only the per-chunk counts (one row per
    chunk) pass through a single task.
    """
    base, kc = _normalise(df.withColumn(f"{_PREFIX}c", chunk), keys)
    ck = kc + [f"{_PREFIX}c"]
    w_in = Window.partitionBy(*ck).orderBy(*order)
    inner = base.withColumn(f"{_PREFIX}rn", F.row_number().over(w_in))
    counts = base.groupBy(*ck).agg(F.count(F.lit(1)).alias("cn"))
    w_prev = (Window.partitionBy(*kc) if kc else Window.partitionBy()).orderBy(
        f"{_PREFIX}c").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select(*ck, F.coalesce(F.sum("cn").over(w_prev), F.lit(0)).alias(f"{_PREFIX}b"))
    out = inner.join(prefix, ck, "left").withColumn(
        name, (F.col(f"{_PREFIX}b") + F.col(f"{_PREFIX}rn")).cast("bigint"))
    return _drop_internal(out)


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, rows: int = 200_000) -> DataFrame:
    """As :func:`row_number`, for whole rows that are dear to move: they are moved and stored once.

    Runs of about ``rows`` rows along ``keys`` and ``order`` are counted within themselves, and one row per
    run tells how many come before it, so a task's share stays the same however long a key's rows are.
    """
    parts = -(-df.count() // rows)
    if parts <= 1:
        return row_number(df, keys, order, F.lit(0), name)
    at, run, first, n = (f"{_PREFIX}{c}" for c in ("at", "run", "first", "n"))
    path = work_dir(df.sparkSession, "numbered")
    placed = (df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn(at, F.monotonically_increasing_id()).withColumn(run, F.spark_partition_id()))
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy(*keys).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(*keys, run).agg(F.min(at).alias(first), F.count(F.lit(1)).alias(n))
            .select(*[F.col(c).alias(f"{_PREFIX}of_{c}") for c in (*keys, run)],
                    (F.col(first) - F.coalesce(F.sum(n).over(before), F.lit(0))).alias(first)))
    here = [F.col(c).eqNullSafe(F.col(f"{_PREFIX}of_{c}")) for c in (*keys, run)]
    return _drop_internal(placed.join(F.broadcast(runs), here).withColumn(name, F.col(at) - F.col(first) + 1))


def last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  col: str, name: str) -> DataFrame:
    """Adds the latest non-null ``col`` among each key's rows up to and including this row."""
    base, kc = _normalise(df.withColumn(f"{_PREFIX}c", chunk), keys)
    ck = kc + [f"{_PREFIX}c"]
    v = F.col(col)
    w_in = Window.partitionBy(*ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = base.withColumn(f"{_PREFIX}l", F.last(v, ignorenulls=True).over(w_in))
    ordering = F.when(v.isNotNull(), F.struct(*[F.col(o) for o in order]))
    lasts = base.groupBy(*ck).agg(F.max_by(v, ordering).alias("cl"))
    w_prev = Window.partitionBy(*kc).orderBy(f"{_PREFIX}c").rowsBetween(Window.unboundedPreceding, -1)
    prefix = lasts.select(*ck, F.last("cl", ignorenulls=True).over(w_prev).alias(f"{_PREFIX}b"))
    out = inner.join(prefix, ck, "left").withColumn(
        name, F.coalesce(F.col(f"{_PREFIX}l"), F.col(f"{_PREFIX}b")))
    return _drop_internal(out)


def in_chunks(df: DataFrame, order: Sequence[str], rows: int = 1_000_000) -> tuple[DataFrame, Column]:
    """``df`` and a chunk of it for the helpers above: runs of about ``rows`` rows along ``order``.

    However crowded a moment is, it is split.  Where there are several chunks, the rows are kept in
    the checkpoint folder, so that a task that runs again finds every row in the same chunk.
    """
    parts = -(-df.count() // rows)
    if parts <= 1:
        return df, F.lit(0)
    name = f"{_PREFIX}part"
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(parts, *order).withColumn(name, F.spark_partition_id()).checkpoint(), F.col(name)


def offset_chunk(offset: Column, size: int = 1_000_000) -> Column:
    """Chunk by runs of ``size`` consecutive offsets."""
    return F.floor(offset / F.lit(size)).cast("bigint")
