"""Documents that hold benchmark items, also with other numbers, names or units.

Numbers, units after a number and capitalised words become typed placeholders.  Every run of
eight words is looked up by hash among the runs of the benchmark, both as such a template and
as plain lower-case words, which finds copies in another case.  Matches on the same alignment belong to one occurrence of an item; it
counts if the placeholders were filled consistently: one value of the item always stands for
one value of the document, and the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keelson.llm.storage import stored

WINDOW = 8
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|miles|feet|inches|pounds|ounces|dollars|euros|cents|percent|degrees|watts|volts"
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
#: Up to so many runs of the benchmark (some 200 bytes of hashes each) go to every task.
MOST_SENT = 1_000_000


def _words(text: Column) -> Column:
    """Hashes of the lower-case runs of letters and digits; characters beyond ASCII are letters."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7f]+"), ""), lambda x: F.xxhash64(x))


def _is_placeholder(word: Column) -> Column:
    return word.isin(*[F.xxhash64(F.lit(x)) for x in (NUMBER, UNIT, NAME)])


def _templates(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and the words of every text, plain as ``values`` and with placeholders as ``template``."""
    text = F.coalesce("text", F.lit(""))
    text = F.when(text.rlike("[0-9]"), F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", "")).otherwise(text)
    rows = rows.select(key, text.alias("text"))
    typed = F.regexp_replace("text", r"(?<![\p{L}0-9])\p{Lu}\p{L}+", NAME)
    typed = F.when(typed.rlike("[0-9]"), F.regexp_replace(
        F.regexp_replace(typed, rf"(?<=[0-9] )(?:{UNITS})(?![\p{{L}}0-9])", UNIT), "[0-9]+", NUMBER)).otherwise(typed)
    return rows.select(key, _words(typed).alias("template"), _words(F.col("text")).alias("values"))


def _starts(words: str) -> Column:
    """Where runs of words begin, from 1; null if there are too few words."""
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))


def _benchmark_runs(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``item_at``, ``hash``, ``slots`` and ``item_values`` of every run, plain and as a template."""
    runs = F.transform(_starts("values"), lambda i: F.struct(
        i.alias("item_at"), F.slice("template", i, WINDOW).alias("slots"), F.slice("values", i, WINDOW).alias("item_values")))
    rows = _templates(benchmark, "item_id").select("item_id", F.explode(runs).alias("run")).select("item_id", "run.*")
    # A run of placeholders alone says nothing.
    telling = (F.col("slots") != F.col("item_values")) & F.exists("slots", lambda x: ~_is_placeholder(x))
    return rows.withColumn("hash", F.explode(F.array_compact(F.array(
        F.xxhash64("item_values"), F.when(telling, F.xxhash64("slots"))))))


def _document_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and ``hash`` of every run, plain and as a template, with its words as ``values``."""
    runs = F.transform(_starts("values"), lambda i: F.struct(
        i.alias("at"), F.slice("values", i, WINDOW).alias("values"), F.xxhash64(F.slice("template", i, WINDOW)).alias("typed")))
    rows = _templates(documents, "doc_id").select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run.*")
    plain = F.xxhash64("values")
    # Without placeholders both are the same run.
    hashes = F.when(plain == F.col("typed"), F.array(plain)).otherwise(F.array(plain, F.col("typed")))
    return rows.select("doc_id", "at", "values", F.explode(hashes).alias("hash"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_runs: int = 5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``runs`` for every benchmark item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``.  An occurrence needs ``least_runs`` matching runs, twelve
    words in a row with the default, or all runs of a shorter item.  Items of fewer than
    eight words are too common to tell and never match, as do null texts.  Rows with equal
    ``doc_id`` are one document here; rows without one are never reported.
    """
    items = stored(_benchmark_runs(benchmark.select("item_id", "text")), "benchmark")
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("all"))
    runs = F.broadcast(items) if items.count() <= MOST_SENT else items
    docs = documents.select("doc_id", "text").filter("doc_id is not null")
    met = _document_runs(docs).join(runs, "hash")
    filled = F.filter(F.arrays_zip("slots", "item_values", "values"), lambda x: _is_placeholder(x["slots"]))
    pairs = F.transform(filled, lambda x: F.struct(x["item_values"].alias("ours"), x["values"].alias("theirs")))
    found = (met.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.countDistinct("item_at").alias("runs"),
                  F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    one_to_one = ((F.size(F.array_distinct("pairs.ours")) == F.size("pairs"))
                  & (F.size(F.array_distinct("pairs.theirs")) == F.size("pairs")))
    return (found.filter(one_to_one).join(sizes, "item_id")
            .filter(F.col("runs") >= F.least(F.lit(least_runs), F.col("all")))
            .groupBy("doc_id", "item_id").agg(F.max("runs").alias("runs")))
