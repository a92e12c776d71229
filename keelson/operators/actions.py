"""Applying producer actions to tables, and the change events that applying them makes.

An action is ``{"operation", "clazz", "object"}``: ``clazz`` names the table, the
object's ``id`` the row.  Deletes remove the row (a missing id does nothing); every
other operation stores the object, replacing the whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from keelson.functions import json as J
from keelson.operators import ordered

ORDER = ["timestamp", "partition", "offset"]


def prepare(actions: DataFrame, classes: Sequence[str], deletes: Sequence[str], text: str = "value_text",
            rows: int = 1_000_000) -> DataFrame:
    """Decoded actions of the known classes: ``clazz``, ``id``, ``is_delete``, ``object``.

    ``seq`` numbers every readable action in (timestamp, partition, offset) order before
    unknown classes are dropped; the numbering goes through counts of runs of ``rows`` actions,
    so only one row per run passes through a single task.
    """
    v = J.parse(F.col(text))
    a = actions.withColumn("__v", v).filter(F.col("__v").isNotNull())
    a, chunk = ordered.in_chunks(a.drop("__v"), ORDER, rows)
    a = ordered.row_number(a, [], ORDER, chunk, "seq").withColumn("__v", v)
    a = a.select("*", J.get_string(F.col("__v"), "$.operation").alias("operation"),
                 J.get_string(F.col("__v"), "$.clazz").alias("clazz"),
                 J.get_long_lenient(F.col("__v"), "$.object.id").alias("id"),
                 J.text_map(F.get_json_object(F.col(text), "$.object")).alias("object"))
    return (a.filter(F.col("clazz").isin(*classes) & F.col("id").isNotNull())
            .withColumn("is_delete", F.coalesce(F.col("operation").isin(*deletes), F.lit(False)))
            .drop("__v"))


def final_tables(prepared: DataFrame) -> DataFrame:
    """Rows left after applying every action in order: the last action per row wins.

    Applying the same actions again gives the same tables, since replays and repeats
    change neither the last action nor its object.
    """
    last = prepared.groupBy("clazz", "id").agg(
        F.max_by(F.struct("is_delete", "object"), F.struct(*ORDER)).alias("l"))
    return last.filter(~F.col("l.is_delete")).select(
        F.col("clazz").alias("table_name"), "id", F.col("l.object").alias("row"))


STATE = ("table_name string, id bigint, row map<string,string>, deleted boolean, "
         "applied struct<timestamp:timestamp,partition:int,offset:bigint>")


def batch_state(batch: DataFrame) -> DataFrame:
    """What a batch of actions leaves of each row that it names, with the position of the last action ``applied``.

    Deleted rows are kept as such, so that an older action that comes later does not bring them back.
    """
    position = F.struct(*ORDER)
    last = batch.groupBy("clazz", "id").agg(F.max_by(F.struct("is_delete", "object"), position).alias("l"),
                                            F.max(position).alias("applied"))
    return last.select(F.col("clazz").alias("table_name"), "id", F.when(~F.col("l.is_delete"), F.col("l.object")).alias("row"),
                       F.col("l.is_delete").alias("deleted"), "applied")


def newest(states: DataFrame) -> DataFrame:
    """One state per row: the one whose action is the latest."""
    return (states.groupBy("table_name", "id")
            .agg(F.max_by(F.struct("row", "deleted", "applied"), "applied").alias("s")).select("table_name", "id", "s.*"))


def upsert_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The state of all tables after applying one batch of actions to the state before.

    Older actions change nothing, so batches may be replayed in any order; :func:`rows_of` gives
    the rows that are there.
    """
    state = batch_state(batch)
    return state if current is None else newest(current.unionByName(state))


def rows_of(state: DataFrame) -> DataFrame:
    """The rows that a state of :func:`upsert_batch` holds."""
    return state.filter(~F.col("deleted")).select("table_name", "id", "row")


def _changed(old: str, new: str):
    """Fields of ``new`` whose value differs from ``old`` (or is absent there), in
    ``new``'s order, then fields of ``old`` that ``new`` lacks; null differs from every text."""
    o, n = F.col(old), F.col(new)
    new_keys = F.coalesce(F.map_keys(n), F.array().cast("array<string>"))
    old_keys = F.coalesce(F.map_keys(o), F.array().cast("array<string>"))

    def differs(k):
        present = F.coalesce(F.map_contains_key(o, k), F.lit(False))
        return ~present | ~F.try_element_at(o, k).eqNullSafe(F.try_element_at(n, k))

    gone = F.filter(old_keys, lambda k: ~F.coalesce(F.map_contains_key(n, k), F.lit(False)))
    return F.concat(F.filter(new_keys, differs), gone)


def change_events(prepared: DataFrame) -> DataFrame:
    """Row change events from applying the actions in (timestamp, partition, offset) order.

    ``seq`` is each action's 1-based position in that order.  Storing into an absent row
    is an insert; storing different fields into a present row an update (with the
    changed field names); storing identical fields nothing; deleting a present row a
    delete; deleting an absent row nothing.  Whether a row is present depends only on
    the previous action on it, found per chunk of a million actions and joined across chunks.
    """
    prev = ordered.previous_row(prepared, ["clazz", "id"], ["seq"], ordered.offset_chunk(F.col("seq")),
                                ["is_delete", "object"], "__prev")
    present = F.col("__prev").isNotNull() & ~F.col("__prev.is_delete")
    ev = prev.withColumn("__old", F.col("__prev.object")).withColumn("__chg", _changed("__old", "object"))
    op = (F.when(~F.col("is_delete") & ~present, F.lit("insert"))
          .when(~F.col("is_delete") & present & (F.size("__chg") > 0), F.lit("update"))
          .when(F.col("is_delete") & present, F.lit("delete")))
    out = ev.withColumn("operation", op).filter(F.col("operation").isNotNull())
    return out.select("seq", F.col("clazz").alias("table_name"), "operation", "id",
                      F.when(F.col("operation") == "update", F.col("__chg"))
                      .otherwise(F.array().cast("array<string>")).alias("changed"),
                      F.when(F.col("operation") == "update", F.size("__chg")).cast("int").alias("nb_changes"),
                      F.col("timestamp").alias("ts"),
                      F.when(present, F.col("__old")).alias("before"),
                      F.when(~F.col("is_delete"), F.col("object")).alias("after"))
