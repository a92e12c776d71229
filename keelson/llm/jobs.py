"""The jobs over the tables in a folder, each a function of (session, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.llm import toxicity
from keelson.llm.decontamination import find_leaks
from keelson.llm.exact_index import exact_duplicates
from keelson.llm.lattice import score_texts
from keelson.llm.licenses import find_licenses
from keelson.llm.near_duplicates import near_duplicate_classes
from keelson.llm.packing import document_examples, pack
from keelson.llm.personal_data import STRICT, with_personal_data
from keelson.llm.quality import judge_quality
from keelson.llm.storage import sent_if_small
from keelson.llm.token_counts import count_tokens
from keelson.llm.tokens import tokenizer_file
from keelson.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens; ids appear as a checksum per piece."""
    pieces = pack(document_examples(_table(spark, folder, "documents")), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def _remainder(column: str, n: int) -> F.Column:
    """A document's fold: crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model learned from labelled documents, without the fifth that is held out."""
    labels = _table(spark, folder, "labels").filter(_remainder("doc_id", 5) != 0).select("doc_id", "toxic")
    return toxicity.train(_table(spark, folder, "documents").select("doc_id", "text").join(sent_if_small(labels), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` ones had no part in learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, folder)).select("doc_id", "score")
    return scored.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, and where it names the three most common ones."""
    found = find_licenses(_table(spark, folder, "documents"))
    base, own = F.col("phrases.label"), F.col("detections.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(base))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base, own))).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.when(F.size("phrases") > 0, 0.8), F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long, varied and usual enough to keep."""
    judged = judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"),
                         "class_distance", "common_distance")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by a model that a seventh of the documents has no part in."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", (_remainder("doc_id", 7) != 2).alias("training"))
    scored = score_texts(documents, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark items, and which items."""
    documents = _table(spark, folder, "documents")
    leaks = (find_leaks(documents, _table(spark, folder, "benchmark"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("items"), F.sum("runs").alias("n_runs")))
    return documents.select("doc_id").join(leaks, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"), F.coalesce("n_runs", F.lit(0)).alias("n_runs"),
        F.array_join("items", ",").alias("items"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data, and how much of each strict kind."""
    found = with_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda x: x["strict"])
    return found.select("doc_id", *map(number, STRICT),
                        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are byte-for-byte copies, and which of them stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components of largest variance."""
    white = whiten(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return white.select("vec_id", "component", "n", F.col("distance").cast("long").alias("deviation"), "whitened", "explained",
                        "identity_error")
