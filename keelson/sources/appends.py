"""Folders that grow by whole appends, each with the state that it leaves behind.

An append is written beside the others under a name that readers skip, and then gets its final
name, ``append=000001`` and so on, in one step of the storage.  Its files and its state (offsets,
positions, a cursor) thus appear together: a job that stops at any point has either done its
append or left no trace that a reader or the next run would see.  Two writers cannot take the same
number; the later one starts again from the state that the other left.

This needs storage that renames a folder as a whole, as HDFS and file systems do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson import files

_STATE = "_state.json"


def numbers(spark: SparkSession, folder: str) -> list[int]:
    """The appends in ``folder``, oldest first."""
    return sorted(int(n.removeprefix("append=")) for n in files.names(spark, folder) if n.startswith("append="))


def path_of(folder: str, number: int) -> str:
    return f"{folder}/append={number:06d}"


def state_of(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """The number of the last append and its state; 0 and nothing before the first."""
    done = numbers(spark, folder)
    return (done[-1], _state(spark, folder, done[-1])) if done else (0, {})


def states(spark: SparkSession, folder: str) -> list[dict]:
    """The state that each append left, oldest first."""
    return [_state(spark, folder, n) for n in numbers(spark, folder)]


def _state(spark: SparkSession, folder: str, number: int) -> dict:
    return json.loads(files.read_text(spark, f"{path_of(folder, number)}/{_STATE}"))


def append(spark: SparkSession, folder: str, write: Callable[[str, dict], dict | None]) -> int | None:
    """Adds what ``write(path, state)`` puts into ``path``, given the last state; it returns the next one.

    If it returns None, nothing is added.  It is called again if another writer came first.
    Returns the number of the append.
    """
    while True:
        last, state = state_of(spark, folder)
        staged = f"{folder}/_staged-{uuid.uuid4().hex}"
        after = write(staged, state)
        if after is None:
            return None
        files.write_text(spark, f"{staged}/{_STATE}", json.dumps(after))
        if files.publish(spark, staged, path_of(folder, last + 1)):
            return last + 1


def read(spark: SparkSession, folder: str, schema, number: int | None = None) -> DataFrame:
    """The rows of all appends, or of one."""
    one = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if number is None and not numbers(spark, folder):
        return spark.createDataFrame([], schema)
    return one.parquet(folder if number is None else path_of(folder, number))
