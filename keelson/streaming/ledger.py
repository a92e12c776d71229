"""Streams that count every record of a log once, in whatever order records and replays arrive.

Each batch becomes one append of the output folder.  With it are stored the offsets seen so far, as
ranges per topic and partition: a log that was read without gaps takes one row per million records,
however long it grows.  Output, ranges and batch number appear in one step, so a batch that runs again
after a stop is either done or not begun, and the streaming query itself needs no state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keelson.session import work_dir
from keelson.sources import appends
from keelson.sources.logs import RECORD_ID

#: Ranges do not cross multiples of this many offsets, so that each is found by its block.
BLOCK = 1_000_000
_SEEN = "topic string, partition int, block long, start long, end long"
#: After so many appends a table of totals is written whole again.
REWRITE_EVERY = 20


def _block(offset: Column) -> Column:
    return F.floor(offset / BLOCK).cast("long")


def _seen(spark: SparkSession, out: str) -> DataFrame:
    last = appends.state_of(spark, out)[0]
    return spark.read.schema(_SEEN).parquet(f"{appends.path_of(out, last)}/_seen") if last else spark.createDataFrame([], _SEEN)


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Each record of ``records`` once, without those in the ranges ``seen``."""
    ranges = seen.select(*[F.col(c).alias(f"__{c}") for c in seen.columns])
    inside = ((F.col("topic") == F.col("__topic")) & (F.col("partition") == F.col("__partition"))
              & (_block(F.col("offset")) == F.col("__block")) & F.col("offset").between(F.col("__start"), F.col("__end")))
    return records.dropDuplicates(RECORD_ID).join(ranges, inside, "left_anti")


def merged(seen: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges ``seen`` with the offsets of ``records``, joined where they touch."""
    single = records.select("topic", "partition", _block(F.col("offset")).alias("block"), F.col("offset").alias("start"),
                            F.col("offset").alias("end")).distinct()
    by = Window.partitionBy("topic", "partition", "block").orderBy("start", "end")
    reached = F.max("end").over(by.rowsBetween(Window.unboundedPreceding, -1))
    first = seen.unionByName(single).withColumn("__new", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
    return (first.withColumn("__run", F.sum("__new").over(by.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("topic", "partition", "block", "__run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("__run"))


def _run(stream: DataFrame, out: str, write: Callable[[DataFrame, str], None], trigger: dict | None = None) -> None:
    """Runs ``write(new records, folder)`` for each batch, whose append then has what it wrote."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def add(staged: str, state: dict) -> dict | None:
            if state.get("batch", -1) >= batch_id:
                return None
            seen = _seen(spark, out)
            write(unseen(batch, seen), staged)
            merged(seen, batch).write.parquet(f"{staged}/_seen")
            return {"batch": batch_id}

        appends.append(spark, out, add)

    query = (stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(each)
             .trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None:
        query.awaitTermination()


def run_records(stream: DataFrame, out: str, rows: Callable[[DataFrame], DataFrame], trigger: dict | None = None) -> None:
    """Appends to ``out`` what ``rows`` makes of the records of a log stream.

    By default it takes what the log has now and stops; a later call goes on from there.  Read the
    result with :func:`keelson.sources.appends.read`.
    """
    _run(stream, out, lambda new, staged: rows(new).write.parquet(staged), trigger)


def run_totals(stream: DataFrame, out: str, keys: Sequence[str], rows: Callable[[DataFrame], DataFrame],
               combine: dict[str, Callable[[str], Column]], trigger: dict | None = None) -> None:
    """Keeps totals per key at ``out``: ``rows`` makes partial ones of new records, ``combine`` adds them up.

    Each append has the totals that changed; from time to time it has all of them, and readers begin
    there.  Read them with :func:`read_totals`.
    """
    def write(new: DataFrame, staged: str) -> None:
        spark, part = new.sparkSession, rows(new)
        number = appends.state_of(spark, out)[0] + 1
        before = part.limit(0) if number == 1 else read_totals(spark, out, keys, part.schema)
        both = before.withColumn("__new", F.lit(False)).unionByName(part.withColumn("__new", F.lit(True)))
        total = both.groupBy(*keys).agg(*[f(c).alias(c) for c, f in combine.items()], F.max("__new").alias("__new"))
        changed = total if number % REWRITE_EVERY == 0 else total.filter("__new")
        changed.drop("__new").withColumn("append_no", F.lit(number)).write.parquet(staged)

    _run(stream, out, write, trigger)


def read_totals(spark: SparkSession, out: str, keys: Sequence[str], schema) -> DataFrame:
    """The latest totals of each key."""
    last = appends.state_of(spark, out)[0]
    first = last - last % REWRITE_EVERY or 1
    names = spark.createDataFrame([], schema).columns
    if not last:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*[appends.path_of(out, n) for n in range(first, last + 1)])
    values = [c for c in names if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "append_no").alias("__r")).select(*keys, "__r.*").select(names)


def run_in_order(stream: DataFrame, out: str, time: str, grace: str, rows: Callable[[DataFrame], DataFrame],
                 release: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]], final: bool = False) -> None:
    """Hands new records to ``release`` in the order of their time.

    Records wait in ``out`` until one arrives that is later by more than ``grace``; with ``final`` none
    waits any longer.  ``release(due, carried)`` returns the output for the records that are due and
    what to carry on to the next ones, such as a total per key.  A record that comes later than the grace
    allows is handed over when it comes.
    """
    def parts(spark: SparkSession) -> dict[str, DataFrame | None]:
        last = appends.state_of(spark, out)[0]
        return {k: spark.read.parquet(f"{appends.path_of(out, last)}/_{k}") if last else None for k in ("waiting", "carried")}

    def add_to(staged: str, new: DataFrame | None, all_due: bool) -> None:
        spark = stream.sparkSession
        before = parts(spark)
        known = [d for d in (before["waiting"], new) if d is not None]
        every = known[0] if len(known) == 1 else known[0].unionByName(known[1])
        path = work_dir(spark, "in-order")
        every.write.parquet(path)  # read several times below
        every = spark.read.schema(every.schema).parquet(path)
        newest = every.agg(F.max(time)).first()[0]
        due = F.lit(True) if all_due or newest is None else F.coalesce(F.col(time) < F.lit(newest) - F.expr(f"interval {grace}"), F.lit(True))
        result, carried = release(every.filter(due), before["carried"])
        result.write.parquet(staged)
        carried.write.parquet(f"{staged}/_carried")
        every.filter(~due).write.parquet(f"{staged}/_waiting")

    _run(stream, out, lambda new, staged: add_to(staged, rows(new), False))
    if final and appends.numbers(stream.sparkSession, out):
        def flush(staged: str, state: dict) -> dict:
            add_to(staged, None, True)
            _seen(stream.sparkSession, out).write.parquet(f"{staged}/_seen")
            return state

        appends.append(stream.sparkSession, out, flush)
