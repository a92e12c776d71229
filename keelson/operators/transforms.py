"""Projections, filters and routing over keyed streams (batch or streaming)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals a literal exactly."""
    return df.filter(F.col(col) == F.lit(value))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose column matches a SQL LIKE pattern, case-sensitively."""
    return df.filter(F.col(col).like(pattern))


def filter_predicate(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which a predicate is true; a null predicate drops the row."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]], out: str = "branch",
           default: str | None = None) -> DataFrame:
    """Sends each row to the first branch whose predicate holds.

    ``branches`` is an ordered list of (name, predicate).  Rows matching none go to
    ``default``, or are dropped when it is None.  One ``when`` chain evaluates the
    predicates in order, so a row is never routed twice.
    """
    chain = None
    for name, pred in branches:
        p = F.coalesce(pred, F.lit(False))
        chain = F.when(p, F.lit(name)) if chain is None else chain.when(p, F.lit(name))
    chain = chain.otherwise(F.lit(default)) if default is not None else chain
    routed = df.withColumn(out, chain)
    return routed if default is not None else routed.filter(F.col(out).isNotNull())
