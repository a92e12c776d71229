"""Scalar text expressions shared by the keyed-stream operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8(col: Column) -> Column:
    """Binary log bytes as UTF-8 text (null stays null)."""
    return col.cast("string")


def first_token(text: Column) -> Column:
    """Text up to the first comma or space, exclusive.

    A text starting with either gives the empty token; a text with neither is its own
    token.
    """
    return F.split(text, "[, ]", 2).getItem(0)


def window_key(token: Column, start: Column, end: Column) -> Column:
    """``[token@S/E]`` with the window bounds in epoch milliseconds."""
    return F.format_string("[%s@%d/%d]", token, F.unix_millis(start), F.unix_millis(end))


def epoch_ms_to_ns_text(ms: Column) -> Column:
    """Epoch milliseconds as nanosecond text (``ts_ms`` followed by six zeros)."""
    return F.concat(ms.cast("string"), F.lit("000000"))
