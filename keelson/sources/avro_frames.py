"""Registry-framed Avro values: decode by schema id to JSON, and encode back.

A framed value is one zero byte, a 4-byte big-endian schema id and one binary datum of that
schema.  Splitting the frame is a plain expression; the datum is read in Arrow batches by a small
reader built once per schema.  The registered schemas are a handful of rows and travel with the
tasks, so a log that mixes schema versions is decoded in one pass without a join.
"""

from __future__ import annotations

import io
import json
import struct
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

# Ship this module's helpers to the Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def schemas_by_id(registry: DataFrame) -> dict[int, str]:
    """The registered schemas; the registry is a small table by nature."""
    return {int(r["schema_id"]): r["schema"] for r in registry.select("schema_id", "schema").collect()}


def with_frames(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``framed`` (a well-formed frame) and, where it is, ``schema_id`` and ``avro_body``."""
    v = F.col(value)
    framed = F.coalesce((F.length(v) >= 5) & (F.hex(F.substring(v, 1, 1)) == "00"), F.lit(False))
    return (df.withColumn("framed", framed)
            .withColumn("schema_id", F.when(framed, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")))
            .withColumn("avro_body", F.when(framed, F.substring(v, 6, 2_147_483_647))))


def _take(data: io.BytesIO, n: int) -> bytes:
    got = data.read(n) if n >= 0 else b""
    if len(got) != n:
        raise ValueError("the value ends early")
    return got


def _read_long(data: io.BytesIO) -> int:
    number, shift = 0, 0
    while True:
        byte = _take(data, 1)[0]
        number |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return (number >> 1) ^ -(number & 1)


def _write_long(number: int) -> bytes:
    number, out = (number << 1) ^ (number >> 63), bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes(out) + bytes([number])


def _write_text(text: str) -> bytes:
    return _write_long(len(text.encode())) + text.encode()


#: Reader and writer of each primitive type.
PRIMITIVES = {
    "null": (lambda data: None, lambda value: b""),
    "boolean": (lambda data: _take(data, 1) != b"\0", lambda value: bytes([value])),
    "int": (_read_long, _write_long),
    "long": (_read_long, _write_long),
    "float": (lambda data: struct.unpack("<f", _take(data, 4))[0], lambda value: struct.pack("<f", value)),
    "double": (lambda data: struct.unpack("<d", _take(data, 8))[0], lambda value: struct.pack("<d", value)),
    "string": (lambda data: _take(data, _read_long(data)).decode(), _write_text),
}


def codec(schema, named: dict | None = None) -> tuple[Callable, Callable]:
    """Reader and writer for a schema of records, optional values and primitive types.

    Of a union, a value is written as null or as the one other type.
    """
    named = {} if named is None else named
    if isinstance(schema, list):
        if len(schema) - schema.count("null") != 1:
            raise ValueError(f"unsupported union {schema}")
        branches = [codec(s, named) for s in schema]
        null = schema.index("null") if "null" in schema else None
        other = next(i for i, s in enumerate(schema) if s != "null")

        def write(value):
            at = null if value is None else other
            return _write_long(at) + branches[at][1](value)

        def read(data):
            at = _read_long(data)
            if at < 0:
                raise ValueError("negative branch of a union")
            return branches[at][0](data)

        return read, write
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "record":
        fields: list = []
        both = (lambda data: {name: read(data) for name, (read, _) in fields},
                lambda value: b"".join(put(value.get(name)) for name, (_, put) in fields))
        named[schema["name"]] = both
        fields += [(f["name"], codec(f["type"], named)) for f in schema["fields"]]
        return both
    if isinstance(kind, (dict, list)):
        return codec(kind, named)
    if kind in named or kind in PRIMITIVES:
        return named.get(kind) or PRIMITIVES[kind]
    raise ValueError(f"unsupported type {kind}")


def decoded(schemas: dict[int, str]) -> Callable[[Column, Column], Column]:
    """A function of (schema id, body) that gives the datum as JSON text.

    Null for an unknown schema id and for a body that its schema does not fit exactly.
    """
    @F.pandas_udf("string")
    def decode(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        readers = {k: codec(json.loads(s))[0] for k, s in schemas.items()}

        def one(schema_id, body):
            if body is None or schema_id not in readers:
                return None
            data = io.BytesIO(body)
            try:
                value = readers[schema_id](data)
            except (ValueError, IndexError):
                return None
            return None if data.read(1) else json.dumps(value, ensure_ascii=False)

        for ids, bodies in parts:
            yield pd.Series([one(i, b) for i, b in zip(ids, bodies)], dtype=object)

    return decode


def encoded(schemas: dict[int, str]) -> Callable[[Column, Column], Column]:
    """A function of (schema id, JSON text) that gives the framed value; null stays null."""
    @F.pandas_udf("binary")
    def encode(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        writers = {k: codec(json.loads(s))[1] for k, s in schemas.items()}
        for ids, texts in parts:
            yield pd.Series([None if t is None else b"\0" + struct.pack(">I", int(i)) + writers[int(i)](json.loads(t))
                             for i, t in zip(ids, texts)], dtype=object)

    return encode
