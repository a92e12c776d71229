"""Exact duplicates by an extendible-hash index on shared files.

The index has an entry per distinct text, placed by a 64-bit key of the text.  A directory tells
the bucket of every key prefix.  It starts with one bucket for all keys; a bucket with too many
keys is split by the next bit of the key, and the directory doubles when a bucket already uses
all of its bits.  Every bucket is thus a range of keys, and one task owns it: it chains the texts
that share a key, compares them byte by byte and writes the entries.

Texts whose key no other text has are never moved.  Copies are merged where they are read, so the
owner of a text that fills a third of the table gets one copy from each reading task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keelson.llm.storage import sent_if_small, stored

#: Keys in a bucket at most.
CAPACITY = 32_768
#: Bytes of distinct texts that a reading task holds back to merge copies.
HELD_BYTES = 16 << 20


@dataclass(frozen=True)
class Directory:
    """Buckets by key prefix: ``buckets[p]`` is the bucket of keys whose first ``depth`` bits are p."""

    depth: int
    buckets: np.ndarray

    def slots(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(pa.table({"slot": np.arange(len(self.buckets)), "bucket": self.buckets.astype(np.int64)}))


def _prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit key."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 63 - bits), 1)


def split_buckets(counts: np.ndarray, capacity: int) -> Directory:
    """The directory after splitting every bucket of more than ``capacity`` keys.

    ``counts`` has the number of keys for each prefix of as many bits as splits may use.  A bucket
    that is too full even then stays as it is.
    """
    bits = len(counts).bit_length() - 1
    before = np.concatenate([[0], np.cumsum(counts)])
    depth, buckets = 0, np.zeros(1, np.int64)
    waiting, n = [(0, 0, 0)], 1  # bucket, its number of bits and their value
    while waiting:
        bucket, own, prefix = waiting.pop()
        span = bits - own
        if own == bits or before[(prefix + 1) << span] - before[prefix << span] <= capacity:
            continue
        if own == depth:
            depth, buckets = depth + 1, np.repeat(buckets, 2)
        upper = 2 * prefix + 1
        rest = depth - own - 1
        buckets[upper << rest:(upper + 1) << rest] = n
        waiting += [(bucket, own + 1, upper - 1), (n, own + 1, upper)]
        n += 1
    return Directory(depth, buckets)


def _directory(keys: DataFrame, capacity: int) -> Directory:
    """Only a count for every few thousand keys comes to the driver."""
    bits = (keys.count() // capacity).bit_length() + 2
    counted = keys.groupBy(_prefix(F.col("key"), bits).alias("p")).agg(F.count("key").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[counted["p"].to_numpy()] = counted["n"].to_numpy()
    return split_buckets(counts, capacity)


def _entries(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def _newest(a, b):
    return b if a is None else a if b is None else max(a, b)


def _merge_copies(parts: Iterator[pa.RecordBatch], held_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of what a task reads, as far as memory allows."""
    held, size = {}, 0
    for part in parts:
        schema = part.schema
        for key, digest, keep, n, text in zip(*(part.column(i).to_pylist() for i in range(4)), part.column("text")):
            text = text.as_py()
            same = held.get(text)
            if same is None:
                held[text] = [key, digest, keep, n]
                size += len(text)
            else:
                same[2:] = _newest(same[2], keep), same[3] + n
            if size > held_bytes:
                yield _entries([(*x, t) for t, x in held.items()], schema)
                held, size = {}, 0
    if held:
        yield _entries([(*x, t) for t, x in held.items()], schema)


def _own_buckets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of a task's buckets from its rows in order of their keys.

    A key's texts form a chain; a text equal to one of them joins it, else it ends the chain.
    """
    now, chain = None, []
    for part in parts:
        schema = part.schema.remove(part.schema.get_field_index("text"))
        done = []
        for bucket, key, digest, keep, n, text in zip(*(part.column(i).to_pylist() for i in range(5)), part.column("text")):
            if key != now:
                done += [x[:5] for x in chain]
                now, chain = key, []
            text = text.as_py()
            same = next((x for x in chain if x[5] == text), None)
            if same:
                same[3:5] = _newest(same[3], keep), same[4] + n
            else:
                chain.append([bucket, key, digest, keep, n, text])
        if done:
            yield _entries(done, schema)
    if chain:
        yield _entries([x[:5] for x in chain], schema)


def build_index(documents: DataFrame, key: Column | None = None, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """The index of ``documents``, and the ``doc_id``, ``key`` and ``digest`` of every document.

    The index has ``bucket, key, digest, keep_id, group_size`` for each distinct text, where
    ``digest`` is the SHA-256 of the text in UTF-8.  ``key`` is a 64-bit hash of the column ``text``.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("text") if key is None else key
    docs = documents.select("doc_id", text.alias("text")).select("doc_id", "text", key.alias("key"))
    digests = stored(docs.select("doc_id", "key", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    keys = stored(digests.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "keys")
    directory = _directory(keys, capacity)
    shared = sent_if_small(keys.filter("n > 1").select("key"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"key long, digest binary, keep_id {kind}, group_size long"
    one = F.lit(1).cast("long").alias("group_size")
    copies = (docs.join(shared, "key", "left_semi")
              .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), F.col("doc_id").alias("keep_id"), one,
                      F.col("text").cast("binary").alias("text"))
              .mapInArrow(partial(_merge_copies, held_bytes=HELD_BYTES), f"{columns}, text binary"))
    single = digests.join(shared, "key", "left_anti").select(
        "key", "digest", F.col("doc_id").alias("keep_id"), one, F.lit(b"").alias("text"))
    placed = (copies.unionByName(single).withColumn("slot", _prefix(F.col("key"), directory.depth))
              .join(F.broadcast(directory.slots(spark)), "slot")
              .select("bucket", "key", "digest", "keep_id", "group_size", "text"))
    index = placed.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(_own_buckets, f"bucket long, {columns}")
    return stored(index, "index"), digests


def exact_duplicates(documents: DataFrame, key: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents``.

    Texts are equal if all their bytes are; a null text counts as empty.  Of equal texts the one
    with the largest ``doc_id`` is kept.  A null ``doc_id`` is less than any other, and rows that
    share the kept ``doc_id`` are all marked as kept.  Only ``doc_id`` and ``text`` are read.
    """
    index, digests = build_index(documents, key, capacity)
    groups = sent_if_small(index.filter("group_size > 1").select("key", "digest", "keep_id", "group_size"))
    found = digests.join(groups, ["key", "digest"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
