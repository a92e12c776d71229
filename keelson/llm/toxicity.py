"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models predict each byte from the few before it.  Their own counts of texts with an
expression, less a discount, come first, so that one text that repeats itself weighs no more than another; the mass that the discount frees follows one shared model of lower orders, whose
counts say after how many different bytes an expression was seen in either class.  An
expression that is rare in both classes therefore scores alike in both.

A toxic text is mostly ordinary, so likelihoods are compared per passage of a fixed length: the
evidence of a text is the logarithm of the share of its passages that read toxic.  A share does
not grow with length, so a long harmless text with a few odd passages stays harmless.  A
logistic curve, fitted on labelled texts that the counts leave out, turns evidence into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F, types as T

from keelson.llm.storage import stored
from keelson.llm.text import batches, in_small_batches

ORDER = 6
PASSAGE = 12
DISCOUNT = 0.75
#: A passage reads half toxic at one of these differences of log-likelihoods per byte, whichever tells the
#: labelled texts apart best, and more so the steeper the curve.
HALVES, STEEP = (0.5, 0.7, 0.9, 1.1, 1.3), 16.0
#: Shares are compared with this one, so that texts without a toxic passage all have evidence near zero.
LEAST_SHARE = 1e-5
#: Differences are kept in tables of this many slots, so what is sent to tasks has a fixed size.
SLOTS = 1_048_573


@dataclass(frozen=True)
class ToxicityModel:
    """``seen`` and ``unseen``: toxic minus ordinary log-probability of a byte after its context,
    by n-gram, and by context where the n-gram is new (NaN: not in the labelled texts)."""

    seen: np.ndarray
    unseen: np.ndarray
    half: float
    slope: float
    intercept: float


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of lower-cased texts with the bytes before it as one number; where texts start."""
    gap = b"\n" * PASSAGE
    data = np.frombuffer(gap + gap.join(x.lower() for x in texts) + gap, np.uint8)
    out = np.zeros(len(data) - ORDER + 1, np.int64)
    for i in range(ORDER):
        out = (out << 8) | data[i:i + len(out)]
    starts = np.cumsum([PASSAGE - ORDER + 1] + [len(x) + PASSAGE for x in texts])
    return out, starts


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(rows: list[tuple]) -> pa.RecordBatch:
        every, at = np.unique(np.concatenate([x for x, _, _ in rows]), return_inverse=True)
        n = [np.bincount(at, np.concatenate([x[i] for x in rows]), len(every)).astype(np.int64) for i in (1, 2)]
        return pa.RecordBatch.from_arrays([pa.array(every), *map(pa.array, n)], ["gram", "toxic", "ordinary"])

    rows, size = [], 0
    for part in parts:
        labels = np.array(part.column("toxic").to_pylist(), bool)
        for at, raw in batches(part.column("text")):
            for label in (True, False):
                chosen = [x for x, y in zip(raw, labels[at:at + len(raw)]) if y == label]
                if chosen:
                    grams, n = np.unique(np.concatenate([np.unique(_grams([x])[0]) for x in chosen]), return_counts=True)
                    rows.append((grams, n * label, n * (not label)))
                    size += len(grams)
            if size > 4_000_000:
                yield table(rows)
                rows, size = [], 0
    if rows:
        yield table(rows)


def _shared(types: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``p``: probability of its last byte after the others by continuation counts."""
    if order == 0:
        return types.select(F.lit(0).cast("long").alias("gram"), F.lit(1 / 256).alias("p")).limit(1)
    own = types.groupBy(F.expr(f"gram & {256**order - 1}").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    after = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 rows
    own = own.withColumn("all", F.sum("n").over(after)).withColumn("kinds", F.count("n").over(after))
    if order == 1:
        lower = own.withColumn("p", F.lit(1 / 256))
    else:
        shorter = _shared(own, order - 1).withColumnRenamed("gram", "rest")
        lower = own.withColumn("rest", F.expr(f"gram & {256**(order - 1) - 1}")).join(shorter, "rest")
    return lower.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("p")) / F.col("all")).alias("p"))


def _slots(rows: DataFrame, key: str, value: str, weight: str) -> np.ndarray:
    """A table of fixed size with the weighted mean value of the keys that share a slot."""
    found = rows.groupBy(F.pmod(key, F.lit(SLOTS)).cast("int").alias("slot")).agg(
        (F.sum(F.col(value) * F.col(weight)) / F.sum(weight)).cast("float").alias("value")).toArrow()
    out = np.full(SLOTS, np.nan, np.float32)
    out[found.column("slot").to_numpy()] = found.column("value").to_numpy()
    return out


def train(labelled: DataFrame) -> ToxicityModel:
    """Learns from all rows of ``labelled`` (``text``; ``toxic``: 0 or 1).

    Rows without a label are left out; a null text is empty.  Without texts of both classes
    every text gets the share of toxic rows as its score.
    """
    # The fold by text keeps copies on one side.
    rows = stored(in_small_batches(labelled).filter("toxic is not null").select(
        F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") > 0).alias("toxic")), "labelled")
    fold = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    counts = stored(rows.filter(~fold).mapInArrow(_count, "gram long, toxic long, ordinary long")
                    .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "grams")
    after = Window.partitionBy("context")  # at most 256 rows
    grams = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("rest", F.expr(f"gram & {256**(ORDER - 1) - 1}"))
    for name in ("toxic", "ordinary"):
        every, kinds = F.sum(name).over(after), F.sum((F.col(name) > 0).cast("long")).over(after)
        grams = (grams.withColumn(f"{name}_all", F.greatest(every, F.lit(1)))
                 .withColumn(f"{name}_free", F.when(every > 0, DISCOUNT * kinds / every).otherwise(1.0)))
    shared = _shared(counts, ORDER - 1).withColumnRenamed("gram", "rest")

    def chance(name: str) -> F.Column:
        return F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / F.col(f"{name}_all") + F.col(f"{name}_free") * F.col("p")

    scored = stored(grams.join(shared, "rest").select(
        "gram", "context", (F.col("toxic") + F.col("ordinary")).alias("n"),
        F.log(chance("toxic") / chance("ordinary")).alias("seen"),
        F.log(F.col("toxic_free") / F.col("ordinary_free")).alias("unseen")), "differences")
    tables = _slots(scored, "gram", "seen", "n"), _slots(scored, "context", "unseen", "n")
    share = rows.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    # The tables go to the tasks once for all halves.  What is collected has one row per half, step of evidence and
    # label, however many texts there are.
    sent = labelled.sparkSession.sparkContext.broadcast(tables)
    found = rows.filter(fold).select("toxic", F.posexplode(_evidence(sent, HALVES)("text")).alias("half", "x"))
    every = found.groupBy("half", "toxic", F.round("x", 2).alias("x")).count().toArrow().to_pandas()
    sent.destroy()
    tried = []
    for i, half in enumerate(HALVES):
        steps = every[every["half"] == i]
        slope, intercept = _logistic(steps, share)
        chance = 1 / (1 + np.exp(-np.clip(slope * steps["x"] + intercept, -30, 30)))
        tried.append((-float((steps["count"] * np.log(np.where(steps["toxic"], chance, 1 - chance))).sum()), half, slope, intercept))
    return ToxicityModel(*tables, *min(tried)[1:])


def _logistic(steps: pd.DataFrame, share: float) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a light penalty that keeps them finite."""
    share = min(max(share, 1e-3), 1 - 1e-3)
    if steps["toxic"].nunique() < 2:
        return 0.0, float(np.log(share / (1 - share)))
    x = np.stack([steps["x"].to_numpy(float), np.ones(len(steps))])
    y, n = steps["toxic"].to_numpy(float), steps["count"].to_numpy(float)
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        slope = x @ (n * (y - p)) - 0.1 * w
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + 0.1 * np.eye(2), slope)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def _evidence(tables: Broadcast, halves: Sequence[float]):
    """The evidence of a text with each of ``halves``, by the ``seen`` and ``unseen`` differences in ``tables``."""
    def evidence(texts: pa.Array) -> pa.Array:
        seen, unseen = tables.value
        out = np.zeros((len(texts), len(halves)))
        for at, raw in batches(texts):
            grams, starts = _grams(raw)
            value = seen[grams % SLOTS]
            new = np.flatnonzero(np.isnan(value))
            value[new] = np.nan_to_num(unseen[(grams[new] >> 8) % SLOTS])
            total = np.concatenate(([0.0], np.cumsum(value, dtype=np.float64)))
            passages = (total[PASSAGE:] - total[:-PASSAGE]) / PASSAGE
            size = np.array([len(x) for x in raw])
            for i, half in enumerate(halves):
                toxic = np.concatenate(([0.0], np.cumsum(1 / (1 + np.exp(STEEP * (half - passages))))))
                # Passages that begin in a text; later ones reach into the next.
                share = (toxic[starts[:-1] + size] - toxic[starts[:-1]]) / (size + PASSAGE)
                out[at:at + len(raw), i] = np.log1p(share / LEAST_SHARE)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(halves), out.ravel())

    return F.arrow_udf(evidence, T.ArrayType(T.DoubleType()))


def score(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``documents`` with ``column``, the probability that a text is toxic, added or replaced.

    Only ``text`` is read; a null text scores as an empty one.
    """
    sent = in_small_batches(documents).sparkSession.sparkContext.broadcast((model.seen, model.unseen))
    evidence = _evidence(sent, [model.half])("text")[0]
    chance = 1 / (1 + F.exp(-(F.lit(model.slope) * evidence + F.lit(model.intercept))))
    return documents.withColumn(column, chance)
