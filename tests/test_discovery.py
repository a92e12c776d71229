"""Field discovery equals a plain walk over the same records."""

import json
import os

from keelson.plans import entities
from keelson.sources.discovery import discover_fields


def _walk(obj, prefix, out):
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        out.append((path, v))
        if isinstance(v, dict):
            _walk(v, path, out)


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_discovery_matches_walk(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "producer_log.parquet")).dropDuplicates(
        ["topic", "partition", "offset"]).select("topic", "value").collect()
    want = {}
    for r in rows:
        if r["value"] is None:
            continue
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        found = []
        _walk(obj, "", found)
        for path, v in found:
            rec = want.setdefault((r["topic"], path), [0, 0, set()])
            rec[0] += 1
            if v is not None:
                rec[1] += 1
                rec[2].add(_kind(v))
    got = {(r["topic"], r["path"]): [r["records"], r["non_null"], set(r["types"])]
           for r in entities.json_field_discovery(spark, odd).collect()}
    assert got == want


def test_discovery_of_odd_values(spark):
    # Made-up values for the test: nesting, dots in keys, long and fractional numbers, no objects at all.
    texts = ['{"a":{"b":{"c":null}},"n":1}', '{"a":{"b":{"c":[{"x":1}]}},"n":1.5}', '{"a":{},"n":123456789012345678901}', '{"a.b":"s","n":true}',
             "{}", "[1]", "7", "{broken", None]
    df = spark.createDataFrame([("t", t) for t in texts], "topic string, value string")
    got = {r["path"]: (r["records"], r["non_null"], r["types"]) for r in discover_fields(df, "topic", "value").collect()}
    assert got == {"a": (3, 3, ["object"]), "a.b": (3, 3, ["object", "string"]), "a.b.c": (2, 1, ["array"]),
                   "n": (4, 4, ["boolean", "integer", "number"])}
    assert discover_fields(df.limit(0), "topic", "value").isEmpty()
