"""From raw documents to training sequences, stage by stage.

Each stage takes the session, the documents that the stages before it kept, and the folder of
the input tables.  Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.llm import jobs, toxicity
from keelson.llm.decontamination import find_leaks
from keelson.llm.near_duplicates import near_duplicate_classes
from keelson.llm.packing import document_examples, pack
from keelson.llm.personal_data import masked, with_personal_data
from keelson.llm.storage import sent_if_small, stored
from keelson.llm.tokens import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are likelier harmless than toxic."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, folder), "__toxicity")
    return scored.filter(F.col("__toxicity") < 0.5).drop("__toxicity")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of each class; rows without an id stay."""
    classes = stored(near_duplicate_classes(docs), "classes")
    rows = classes.filter("doc_id is not null").groupBy("doc_id").agg(
        F.count("class_id").alias("n"), F.min("class_id").alias("class_id"))
    # Few documents go, so these are looked up rather than those that stay.
    other = stored(rows.filter("n > 1 or doc_id <> class_id"), "others")
    single = docs.join(sent_if_small(other.select("doc_id")), "doc_id", "left_anti")
    again = other.filter("n > 1 and doc_id = class_id").select("doc_id")
    return single.unionByName(docs.join(sent_if_small(again), "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(sent_if_small(leaks), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    found = with_personal_data(docs, "__spans").withColumn("text", masked(F.col("text"), F.col("__spans"))).drop("__spans")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack(document_examples(docs), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
