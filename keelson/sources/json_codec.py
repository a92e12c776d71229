"""JSON log values to typed rows, and typed rows to JSON log values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from keelson.functions import json as J
from keelson.functions.plan import computed_once

# Declared fields of the producer's entities, in the order they are written.
MEMBER_FIELDS = [("id", "bigint"), ("firstname", "string"), ("lastname", "string"),
                 ("gender", "string"), ("phone", "string"), ("maritalStatus", "string"),
                 ("teamId", "bigint"), ("age", "int"), ("role", "string")]
ADDRESS_FIELDS = [("id", "bigint"), ("streetName", "string"), ("streetAddress", "string"),
                  ("city", "string"), ("state", "string"), ("country", "string")]
TEAM_FIELDS = [("id", "bigint"), ("name", "string")]


class InvalidRecordError(ValueError):
    """Raised by ``on_error="fail"`` decoding when a record is not a valid JSON object."""


def typed_field(v: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed object, null when missing, JSON null or of another type."""
    path = f"$['{name}']"
    if kind == "string":
        return J.get_string(v, path)
    if kind == "bigint":
        return J.get_long(v, path)
    if kind == "int":
        return J.get_int(v, path)
    if kind == "boolean":
        return J.get_bool(v, path)
    raise ValueError(f"unsupported field type {kind}")


def entity_struct(v: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """A struct of the declared fields of a parsed entity."""
    return F.struct(*[typed_field(v, n, k).alias(n) for n, k in fields])


def decode_json(df: DataFrame, text: str, fields: Sequence[tuple[str, str]],
                on_error: str = "skip") -> tuple[DataFrame, DataFrame]:
    """Decodes a JSON text column into the declared typed fields.

    A null text is a tombstone: ``tombstone = true`` and null fields.  A text that is
    not a valid JSON object is set aside: the first DataFrame holds decoded rows, the
    second the invalid rows with their raw text.  ``on_error="fail"`` raises
    :class:`InvalidRecordError` instead when any invalid row exists.
    """
    parsed = computed_once(df.withColumn("__v", J.parse(F.col(text))))
    valid = F.col(text).isNull() | J.is_object(F.col("__v"))
    rows = parsed.filter(valid).select(
        "*", F.col(text).isNull().alias("tombstone"),
        *[F.when(F.col(text).isNotNull(), typed_field(F.col("__v"), n, k)).alias(n) for n, k in fields]
    ).drop("__v")
    bad = parsed.filter(~valid).drop("__v")
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            raise InvalidRecordError(f"invalid JSON record: {first[0].asDict()}")
    elif on_error != "skip":
        raise ValueError("on_error must be 'fail' or 'skip'")
    return rows, bad


def encode_json(cols: Sequence[Column]) -> Column:
    """JSON text of the given columns in order, writing nulls as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def parse_valid_object(df: DataFrame, text: str, out: str = "v") -> DataFrame:
    """Keeps rows whose ``text`` is a JSON object and adds its VARIANT as ``out``."""
    parsed = computed_once(df.withColumn(out, J.parse(F.col(text))))
    return parsed.filter(J.is_object(F.col(out)))
