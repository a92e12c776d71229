"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are first put on a grid of whole numbers, so that counts, sums and squared distances
are exact.  Each distinct vector is then one centred row of a matrix X.  From a start vector v
the bidiagonalisation multiplies Xv and X'u in turn, each of them a pass over all rows in
parallel, and makes every new vector orthogonal to all earlier ones of its side.  What is left
is a small bidiagonal matrix whose singular values and vectors are those of X.

The vectors u have an entry per row of X and never leave the tasks: each is X times a short
vector that the driver knows, and is made again from it where it is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from keelson.llm.storage import stored

BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors on the grid."""

    n: int
    sums: np.ndarray  # per dimension, whole numbers
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float  # of the covariance of the whitened distinct vectors


def on_grid(vector: Column, scale: int = 256) -> Column:
    """Each entry times ``scale``, rounded down to a whole number; null for a vector that is null
    or has a null, infinite or undefined entry."""
    known = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")), F.lit(float("inf"))) < float("inf"))
    return F.when(known, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Distinct vectors packed into blocks of rows."""
    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for part in parts:
            waiting.append(_matrix(part.column("x"), width))
            n += part.num_rows
            if n >= BLOCK_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(waiting).tobytes()])], ["block"])
                waiting, n = [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(waiting).tobytes()])], ["block"])

    return stored(vectors.mapInArrow(pack, "block binary"), "vectors")


def _summed(blocks: DataFrame, width: int, part, kind: str) -> np.ndarray:
    """Sum over all blocks of what ``part`` makes of each, an array of one shape."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for each in parts:
            for block in each.column("block"):
                got = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = got if total is None else total + got
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = blocks.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["place"])])


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x - basis.T @ (basis @ x)
    return x


def singular_vectors(blocks: DataFrame, centre: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows, largest first, and the right singular vectors as rows.

    ``steps`` is the number of passes over the rows; as many as there are dimensions find all
    vectors, also those whose values tie.
    """
    d = len(centre)
    draw = np.random.Generator(np.random.PCG64(7))
    right, weights, images = np.zeros((0, d)), np.zeros((0, d)), np.zeros((0, d))
    small = np.zeros((steps, steps))
    v, largest = draw.standard_normal(d), 0.0
    v /= np.linalg.norm(v)
    for j in range(steps):
        def products(rows: np.ndarray, v: np.ndarray = v, weights: np.ndarray = weights) -> np.ndarray:
            x = rows - centre
            y = x @ v
            return np.concatenate([x.T @ y, (x @ weights.T).T @ y, [y @ y]])

        got = _summed(blocks, d, products, "double")
        image, shares, square = got[:d], got[d:-1], got[-1]
        right = np.vstack([right, v])
        # Xv without its shares of the earlier u is the new u, of length alpha.
        alpha = np.sqrt(max(0.0, square - shares @ shares))
        largest = max(largest, alpha)
        if alpha > 1e-12 * largest:
            small[j, j] = alpha
            if j:
                small[j - 1, j] = shares[-1]
            weights = np.vstack([weights, (v - shares @ weights) / alpha])
            images = np.vstack([images, (image - shares @ images) / alpha])
            v = _orthogonal(images[-1], right)
            beta = np.linalg.norm(v)
        else:  # the rows do not reach into this direction
            weights, images, beta = np.vstack([weights, np.zeros(d)]), np.vstack([images, np.zeros(d)]), 0.0
        if beta <= 1e-12 * largest:  # all that v can reach is found; go on elsewhere
            v = _orthogonal(draw.standard_normal(d), right)
            beta = np.linalg.norm(v)
        if j + 1 < steps:
            v = v / beta
    _, values, turned = np.linalg.svd(small)
    return values, turned @ right


def fit(vectors: DataFrame, wanted: int = 4, steps: int | None = None) -> Whitening | None:
    """Learns the first ``wanted`` components of ``x``, each distinct vector counting once.

    There are fewer components where the vectors vary in fewer directions, and None is returned
    for an empty table.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct")
    width = distinct.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    blocks = _blocks(distinct, width)
    got = _summed(blocks, width, lambda x: np.concatenate([[len(x)], x.sum(axis=0), [(x * x).sum()]]), "long")
    n, sums, squares = int(got[0]), got[1:-1].astype(np.int64), int(got[-1])
    total = float(n * squares - sum(int(s) ** 2 for s in sums)) / n / n
    if not total:
        return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
    centre = sums / n
    values, components = singular_vectors(blocks, centre, min(steps or width, width))
    variances = values ** 2 / n
    keep = np.flatnonzero(variances[:wanted] > 1e-12 * variances[0])
    components, variances = components[keep], variances[keep]
    scaled = components / np.sqrt(variances)[:, None]

    def covariance(rows: np.ndarray) -> np.ndarray:
        white = (rows - centre) @ scaled.T
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    got = _summed(blocks, width, covariance, "double") / n
    mean, second = got[:len(keep)], got[len(keep):].reshape(len(keep), -1)
    error = np.abs(second - np.outer(mean, mean) - np.eye(len(keep))).max()
    return Whitening(n, sums, components, variances, total, float(error))


def whiten(embeddings: DataFrame, vector: str = "embedding", wanted: int = 4, steps: int | None = None) -> DataFrame:
    """Every vector's value on each component, in units of that component's deviation.

    Adds to each row ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``distance`` (squared distance to their mean, times n squared, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity).  Columns of ``embeddings``
    with these names are replaced.

    Rows without a vector, or with a null, infinite or undefined entry, are left out.  Shorter
    vectors end in zeros.  Repeated rows each get their result and count once in the fit.  A table
    whose vectors do not vary, or are none, has no components and gives no rows.
    """
    added = {"component": "int", "n": "long", "distance": "decimal(38,0)", "whitened": "double", "explained": "double",
             "identity_error": "double"}
    kept = [c for c in embeddings.columns if c not in added]
    rows = embeddings.select(*kept, on_grid(F.col(vector)).alias("__x")).filter(F.col("__x").isNotNull())
    model = fit(rows.select(F.col("__x").alias("x")), wanted, steps)
    if model is None:
        return rows.drop("__x").select("*", *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).limit(0)
    n, sums, width = model.n, model.sums, len(model.sums)
    square = sum(int(s) ** 2 for s in sums)
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T
    explained = [float(v / model.total_variance) for v in model.variances]

    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = _matrix(part.column("__x"), width)
            white = (x - sums / n) @ scaled
            far = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip((x * x).sum(axis=1), x @ sums)]
            same = part.select(kept).columns
            for k, share in enumerate(explained):
                size = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.full(size, k + 1, np.int32)), pa.array(np.full(size, n)), pa.array(far, pa.decimal128(38, 0)),
                     pa.array(white[:, k]), pa.array(np.full(size, share)), pa.array(np.full(size, model.identity_error))],
                    [*kept, *added])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema]
                       + [f"{c} {t}" for c, t in added.items()])
    return rows.mapInArrow(apply, schema)
