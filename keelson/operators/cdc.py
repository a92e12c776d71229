"""Change data capture: envelopes, unwrapping, compaction, diffs, capture and apply.

A change event is ``{"before", "after", "source", "op", "ts_ms"}`` with ``op`` ``c``,
``u`` or ``d``; it may arrive bare or wrapped as ``{"schema": ..., "payload": event}``.
A tombstone is a null value or ``{"schema": null, "payload": null}``.

Row images are read as ``map<string,string>`` in the order of the JSON text (numbers in
decimal, JSON null as null, nested values as JSON text), so diffs work for any table
schema and list columns in the order of the ``before`` image.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from keelson.functions import json as J
from keelson.functions.plan import computed_once
from keelson.functions.text import epoch_ms_to_ns_text
from keelson.operators import ordered

IMAGES = "before map<string,string>, after map<string,string>"


# ---------------------------------------------------------------- envelopes

def parse_envelopes(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Adds the envelope columns of each change-log value.

    ``valid`` is false for values that are not JSON; ``tombstone`` marks both tombstone
    forms; ``wrapped`` marks a schema wrapper; ``env`` (VARIANT) and ``env_text`` hold the
    event itself, ``before``/``after`` its images as ordered maps.
    """
    raw = F.col(text)
    v = J.parse(raw)
    out = df.withColumn("__v", v)
    wrapped = J.is_object(F.col("__v")) & J.has_path(F.col("__v"), "$.schema") & J.has_path(F.col("__v"), "$.payload")
    out = out.withColumn("__wrapped", wrapped)
    payload_null = J.is_json_null(F.col("__v"), "$.payload")
    env_text = F.when(F.col("__wrapped"), F.get_json_object(raw, "$.payload")).otherwise(raw)
    out = (out.withColumn("tombstone", raw.isNull() | (F.col("__wrapped") & payload_null))
           .withColumn("valid", raw.isNull() | F.col("__v").isNotNull())
           .withColumn("env_text", F.when(~F.col("tombstone"), env_text))
           .withColumn("env", F.when(F.col("tombstone"), F.lit(None))
                       .when(F.col("__wrapped"), J.parse(F.col("env_text"))).otherwise(F.col("__v")))
           .withColumn("wrapped", F.when(~F.col("tombstone") & F.col("valid"), F.col("__wrapped")))
           .withColumn("is_envelope", ~F.col("tombstone") & J.is_object(F.col("env")))
           .withColumn("__img", F.when(F.col("is_envelope"), F.from_json(F.col("env_text"), IMAGES)))
           .withColumn("before", F.col("__img.before"))
           .withColumn("after", F.col("__img.after"))
           .drop("__v", "__wrapped", "__img"))
    return computed_once(out)


def envelope_columns(env: Column) -> dict[str, Column]:
    """Typed top-level and source fields of a parsed envelope, by output name."""
    return {"op": J.get_string(env, "$.op"), "ts_ms": J.get_long(env, "$.ts_ms"),
            "table_name": J.get_string(env, "$.source.table"),
            "file": J.get_string(env, "$.source.file"),
            "pos": J.get_long(env, "$.source.pos"),
            "row_no": J.get_int(env, "$.source.row"),
            "snapshot": J.get_bool(env, "$.source.snapshot")}


def decode_envelopes(df: DataFrame, text: str = "value_text") -> tuple[DataFrame, DataFrame]:
    """Typed envelope rows and the quarantined records that are not JSON.

    Tombstones give ``tombstone = true`` and null envelope columns.  Valid JSON that is
    not an object envelope is neither returned nor quarantined.
    """
    p = parse_envelopes(df, text)
    good = p.filter(F.col("valid") & (F.col("tombstone") | F.col("is_envelope")))
    cols = envelope_columns(F.col("env"))
    rows = good.select("*", *[F.when(~F.col("tombstone"), c).alias(n) for n, c in cols.items()])
    rows = rows.withColumn("before", F.when(~F.col("tombstone"), F.col("before"))) \
               .withColumn("after", F.when(~F.col("tombstone"), F.col("after")))
    bad = p.filter(~F.col("valid")).select(*df.columns)
    return rows, bad


def outline(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Each event reduced to time, operation and table; tombstones and bad JSON give nulls."""
    p = parse_envelopes(df, text)
    env = F.when(F.col("valid") & ~F.col("tombstone"), F.col("env"))
    return p.select("*", J.get_long(env, "$.ts_ms").alias("time_ms"), J.get_string(env, "$.op").alias("op"),
                    J.get_string(env, "$.source.table").alias("table_name"))


# ---------------------------------------------------------------- diffs

def changed_columns(before: Column, after: Column) -> Column:
    """Columns of ``before``, in its order, whose text differs in ``after``.

    A column missing from ``after`` counts as changed; JSON null equals the text
    ``null``; columns found only in ``after`` are ignored.
    """
    keys = F.coalesce(F.map_keys(before), F.array().cast("array<string>"))

    def differs(k: Column) -> Column:
        present = F.coalesce(F.map_contains_key(after, k), F.lit(False))
        b = F.coalesce(F.try_element_at(before, k), F.lit("null"))
        a = F.coalesce(F.try_element_at(after, k), F.lit("null"))
        return ~present | (b != a)

    return F.filter(keys, differs)


def field_diff(p: DataFrame) -> DataFrame:
    """Update events with the list and count of columns they changed."""
    upd = p.filter(F.col("is_envelope") & (J.get_string(F.col("env"), "$.op") == "u"))
    changed = changed_columns(F.col("before"), F.col("after"))
    ident = F.coalesce(F.try_element_at(F.col("after"), F.lit("id")), F.try_element_at(F.col("before"), F.lit("id")))
    return upd.select("*", J.get_string(F.col("env"), "$.source.table").alias("table_name"),
                      J.integer_text_to_long(ident).alias("id"), changed.alias("changed"),
                      F.size(changed).alias("nb_changes"))


def diff_lines(p: DataFrame) -> DataFrame:
    """One metric line per change event: table, operation, id and changed columns.

    ``op = u``  -> ``cdc,table=T,operation=update[,id=A][,C=updated]... nbChanges=N,found=1 TIME``
    ``op = d``  -> ``cdc,table=T,operation=delete[,id=B] found=1 TIME``
    other op    -> ``cdc,table=T,operation=insert[,id=A] found=1 TIME``

    TIME is ``ts_ms`` followed by six zeros.  Events lacking ``op``, ``source``,
    ``before``, ``source.table`` or ``ts_ms`` give no line; nothing is escaped.
    """
    env = F.col("env")
    ok = (F.col("is_envelope") & J.has_path(env, "$.op") & J.has_path(env, "$.source")
          & J.has_path(env, "$.before") & J.has_path(env, "$.source.table") & J.has_path(env, "$.ts_ms"))
    q = p.filter(ok)
    op = F.get_json_object(F.col("env_text"), "$.op")
    table = F.get_json_object(F.col("env_text"), "$.source.table")
    time = epoch_ms_to_ns_text(F.get_json_object(F.col("env_text"), "$.ts_ms"))

    def id_tag(image: Column) -> Column:
        ident = F.try_element_at(image, F.lit("id"))
        return F.when(ident.isNotNull(), F.concat(F.lit(",id="), ident)).otherwise(F.lit(""))

    changed = changed_columns(F.col("before"), F.col("after"))
    changed_tags = F.array_join(F.transform(changed, lambda c: F.concat(F.lit(","), c, F.lit("=updated"))), "")
    head = F.concat(F.lit("cdc,table="), table, F.lit(",operation="))
    line = (F.when(op == "u", F.concat(head, F.lit("update"), id_tag(F.col("after")), changed_tags,
                                       F.lit(" nbChanges="), F.size(changed).cast("string"),
                                       F.lit(",found=1 "), time))
            .when(op == "d", F.concat(head, F.lit("delete"), id_tag(F.col("before")), F.lit(" found=1 "), time))
            .otherwise(F.concat(head, F.lit("insert"), id_tag(F.col("after")), F.lit(" found=1 "), time)))
    return q.withColumn("line", line).filter(F.col("line").isNotNull())


# ---------------------------------------------------------------- unwrap and compaction

def unwrap(p: DataFrame, key_text: str = "key_text") -> DataFrame:
    """Each event replaced by its after image; a delete becomes a tombstone.

    The tombstone that follows a delete in the source log is the same deletion, so it is
    dropped and each delete yields exactly one tombstone.  ``id`` comes from the record
    key ``{"id": n}``.
    """
    ev = p.filter(F.col("valid") & (F.col("tombstone") | F.col("is_envelope")))
    op = J.get_string(F.col("env"), "$.op")
    deleted = F.col("tombstone") | F.coalesce(op == "d", F.lit(False))
    return ev.select("*", J.get_long(J.parse(F.col(key_text)), "$.id").alias("id"),
                     deleted.alias("deleted"),
                     F.when(~deleted, F.col("after")).alias("row"),
                     J.get_long(F.col("env"), "$.ts_ms").alias("ts_ms"))


def unwrapped_log(u: DataFrame) -> DataFrame:
    """The unwrapped log: after images plus one tombstone per delete."""
    return u.filter(~F.col("tombstone")).select(
        "topic", "partition", "offset", "id",
        F.when(~F.col("deleted"), F.to_json(F.col("row"))).alias("value"))


def current_tables(u: DataFrame) -> DataFrame:
    """The last unwrapped record per (topic, id) by offset, deletes removed."""
    last = (u.filter(F.col("id").isNotNull())
            .groupBy("topic", "id")
            .agg(F.max_by(F.struct("deleted", "row", "ts_ms"), F.col("offset")).alias("w")))
    return (last.filter(~F.col("w.deleted"))
            .select(F.try_element_at(F.split("topic", r"\."), F.lit(-1)).alias("table_name"), "id",
                    F.col("w.row").alias("row"), F.col("w.ts_ms").alias("ts_ms")))


def row_history(u: DataFrame) -> DataFrame:
    """Every version of every row with the time span in which it held, from :func:`unwrap`'s rows.

    An after image starts a version.  The next version or a delete ends it at that event's time;
    a tombstone that finds it open ends it at the record's time.  Per row only the events that
    start or end a version are ordered, in chunks of offsets, so that a busy row stays parallel.
    """
    start = ~F.col("deleted") & F.col("row").isNotNull()
    ev = u.filter(F.col("id").isNotNull() & (start | F.col("deleted"))).select(
        "topic", "id", "offset", (-F.col("offset")).alias("__back"), "row", start.alias("__start"),
        F.when(F.col("tombstone"), F.col("timestamp")).otherwise(F.timestamp_millis("ts_ms")).alias("__at"))
    ev = ordered.previous_row(ev, ["topic", "id"], ["__back"], ordered.offset_chunk(F.col("__back")), ["__at"], "__next")
    ev = ordered.row_number(ev.filter("__start"), ["topic", "id"], ["offset"], ordered.offset_chunk(F.col("offset")), "version")
    return ev.select(F.try_element_at(F.split("topic", r"\."), F.lit(-1)).alias("table_name"), "id",
                     F.col("version").cast("int").alias("version"), "row", F.col("__at").alias("valid_from"),
                     F.col("__next.__at").alias("valid_to"), F.col("__next").isNull().alias("is_current"))


def compact(log: DataFrame, cols: Sequence[str] = ("topic", "partition", "offset", "timestamp", "key", "value")) -> DataFrame:
    """Keeps the last record per (topic, partition, key) by offset, tombstones included.

    ``max_by`` combines map-side, so compaction of a hot key does not gather it in one
    task; replayed copies collapse into one.
    """
    keep = [c for c in cols if c not in ("topic", "partition", "key")]
    last = log.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct(*keep), F.col("offset")).alias("r"))
    return last.select("topic", "partition", *[F.col(f"r.{c}").alias(c) for c in keep], "key").select(*cols)


# ---------------------------------------------------------------- capture

def _canonical(text: Column) -> Column:
    """JSON text with object keys sorted, so equal decoded values compare equal."""
    return F.to_json(J.parse(text))


def capture_versions(records: DataFrame, key: str, order: str, value: str,
                     chunk_size: int = 1_000_000) -> DataFrame:
    """Change events from successive versions of each key.

    A value while the key is absent gives ``c``; a value whose decoded fields differ
    from the current image gives ``u``; an identical value gives nothing; a tombstone
    while present gives ``d`` and then a tombstone row; a tombstone while absent gives
    nothing.  The previous version per key is found per chunk of offsets and joined
    across chunks, so a hot key is processed in parallel.
    """
    prev = ordered.previous_row(records, ["topic", key], [order],
                                ordered.offset_chunk(F.col(order), chunk_size), [value], "__prev")
    pv = F.col(f"__prev.{value}")
    cur = F.col(value)
    ops = (F.when(cur.isNotNull() & pv.isNull(), F.lit("c"))
           .when(cur.isNotNull() & pv.isNotNull() & (_canonical(cur) != _canonical(pv)), F.lit("u"))
           .when(cur.isNull() & pv.isNotNull(), F.lit("d")))
    ev = prev.withColumn("__op", ops).filter(F.col("__op").isNotNull())
    change = F.struct(F.col("__op").alias("op"), F.lit(False).alias("tombstone"),
                      F.when(F.col("__op") != "c", pv).alias("before"),
                      F.when(F.col("__op") != "d", cur).alias("after"))
    tomb = F.struct(F.lit(None).cast("string").alias("op"), F.lit(True).alias("tombstone"),
                    F.lit(None).cast("string").alias("before"), F.lit(None).cast("string").alias("after"))
    rows = F.when(F.col("__op") == "d", F.array(change, tomb)).otherwise(F.array(change))
    return ev.select("*", F.explode(rows).alias("e")).select(
        "*", "e.op", "e.tombstone", "e.before", "e.after").drop("e", "__op", "__prev")


def snapshot_envelope(rows: DataFrame, server: str, db: str, table: str,
                      after: Column, ts_ms: Column | None = None) -> DataFrame:
    """Existing rows as snapshot change events (``op = c``, ``snapshot = true``, ``ts_sec = 0``)."""
    ts = ts_ms if ts_ms is not None else F.unix_millis(F.current_timestamp())
    return rows.select(F.lit(f"{server}.{db}.{table}").alias("topic"), F.col("id"),
                       F.lit("c").alias("op"), F.lit(None).cast("string").alias("before"),
                       after.alias("after"), F.lit(server).alias("server_name"), F.lit(db).alias("db"),
                       F.lit(table).alias("table_name"), F.lit(True).alias("snapshot"),
                       F.lit(0).cast("bigint").alias("ts_sec"), ts.alias("ts_ms"))


def snapshot_json(events: DataFrame) -> DataFrame:
    """Snapshot events as keyed JSON envelope records for the table's change topic."""
    env = F.to_json(F.struct(
        F.lit(None).cast("string").alias("before"), F.col("after"),
        F.struct(F.col("server_name").alias("name"), F.lit(0).cast("bigint").alias("ts_sec"),
                 F.col("snapshot"), F.col("db"), F.col("table_name").alias("table")).alias("source"),
        F.col("op"), F.col("ts_ms")), {"ignoreNullFields": "false"})
    return events.select("topic", F.to_json(F.struct(F.col("id"))).alias("key"), env.alias("value"))
