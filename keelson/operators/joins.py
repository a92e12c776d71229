"""Time-bounded equi-joins of streams (interval joins) and stream-to-table joins.

Batch interval joins add a time bucket to the key: with buckets as wide as the window,
a partner of a row at bucket ``b`` can only sit in buckets ``b-1``, ``b`` or ``b+1``, so
one side is sent to those three buckets and the join is an equi-join on
(key, bucket) with a range filter.  Each pair meets in exactly one bucket, and a key
with many records spread over time no longer compares every record with every other.
Outer rows are found with anti-joins on row ids, so no copy of a row is padded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keelson.session import work_dir
from keelson.sources.stores import kept


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def interval_pairs(left: DataFrame, right: DataFrame, key: str, lts: str, rts: str,
                   within_seconds: float) -> DataFrame:
    """Every (left, right) pair with equal keys and ``|rts - lts| <= within`` (bounds included).

    Column names of the two sides must be distinct except for ``key``.
    """
    width = max(int(within_seconds * 1_000_000), 1)
    lb = left.withColumn("__b", F.explode(F.sequence(_bucket(F.col(lts), width) - 1, _bucket(F.col(lts), width) + 1)))
    rb = right.withColumn("__b", _bucket(F.col(rts), width))
    lo = F.col(lts) - F.expr(f"make_dt_interval(0, 0, 0, {within_seconds})")
    hi = F.col(lts) + F.expr(f"make_dt_interval(0, 0, 0, {within_seconds})")
    return lb.join(rb, [key, "__b"]).filter(F.col(rts).between(lo, hi)).drop("__b")


def interval_join(left: DataFrame, right: DataFrame, key: str, lts: str, rts: str, within_seconds: float,
                  how: str, left_id: str, right_id: str) -> DataFrame:
    """Interval join of two sides: ``inner``, ``left``, ``right`` or ``full``.

    ``left_id``/``right_id`` identify rows of each side; an unmatched row gives one row
    with the other side's columns null.  The output key is the key of either side.  Where unmatched
    rows are wanted, the pairs are stored first, so that they are joined once and not for each side again.
    """
    pairs = interval_pairs(left, right, key, lts, rts, within_seconds)
    if how == "inner":
        return pairs
    out = pairs = kept(pairs, work_dir(left.sparkSession, "pairs"))
    if how in ("left", "full"):
        hit = pairs.select(left_id).distinct()
        lonely = left.join(hit, left_id, "left_anti")
        out = out.unionByName(lonely, allowMissingColumns=True)
    if how in ("right", "full"):
        hit = pairs.select(right_id).distinct()
        lonely = right.join(hit, right_id, "left_anti")
        out = out.unionByName(lonely, allowMissingColumns=True)
    return out


def stream_interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, lts: str, rts: str,
                         within: tuple[int, int], how: str = "inner", also: Column | None = None) -> DataFrame:
    """Streaming interval join: equal keys, and ``rts - lts`` within the two bounds in seconds.

    Both times need a watermark.  Spark keeps each side's rows until it passes the bounds, and gives
    outer rows only once no partner can arrive any more.  ``also`` narrows the matches further.

    As in batch, a time bucket is part of the key, since Spark compares a row with all that it keeps
    under the same key.  One side goes to every bucket that can hold a partner, and the side whose
    unmatched rows are wanted stays in one.  ``how`` is thus ``inner``, ``left_outer`` or ``right_outer``;
    for all rows of both sides, run the last two as queries of their own and keep one set of the pairs.
    """
    low, high = (F.expr(f"interval '{s}' second") for s in within)
    width = max(within[1] - within[0], 1) * 1_000_000
    match = ((F.col(left_key) == F.col(right_key)) & (F.col("__left") == F.col("__right"))
             & (F.col(rts) >= F.col(lts) + low) & (F.col(rts) <= F.col(lts) + high))

    spread_left = how != "left_outer"
    first, last = (F.col(lts) + low, F.col(lts) + high) if spread_left else (F.col(rts) - high, F.col(rts) - low)
    buckets, one = F.explode(F.sequence(_bucket(first, width), _bucket(last, width))), _bucket(F.col(rts if spread_left else lts), width)
    return (left.withColumn("__left", buckets if spread_left else one)
            .join(right.withColumn("__right", one if spread_left else buckets), match if also is None else match & also, how)
            .drop("__left", "__right"))
