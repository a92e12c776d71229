"""Plan-shaping helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

ROWS_PER_PART = 200_000


def computed_once(df: DataFrame) -> DataFrame:
    """Keeps the columns of ``df`` as computed values for the operators that follow.

    Catalyst pushes filters below projections by copying each referenced column's
    expression into the predicate, so a filter testing a parsed JSON value five times
    parses it five times.  Passing the rows through a one-element ``explode`` stops
    predicates and projections above from being rewritten in terms of the expressions
    below; the parse then runs once per row.  It adds no shuffle.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).alias("__row")).select("__row.*")


def in_even_parts(df: DataFrame, by: Sequence[str], table: DataFrame | None = None) -> DataFrame:
    """Rows that are equal in ``by`` together, in parts of about ``ROWS_PER_PART`` rows however many there are.

    Spark's number of shuffle partitions is fixed and it joins small ones by their compressed size, so
    the share of a task, and the memory to sort it, would grow with the table.  Tables of fewer rows stay as they
    are.  ``table`` is what to count if ``df`` is dearer to compute than the table that it comes from.
    """
    parts = -(-(df if table is None else table).count() // ROWS_PER_PART)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *by) if parts > 1 else df
