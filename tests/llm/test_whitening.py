"""Whitening against a dense eigendecomposition, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from keelson.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def _rows(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "a", "b") for i, v in enumerate(vectors)]


def _expected(vectors, wanted=4):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    return x, fit, values, vectors


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 12)) * np.linspace(0.1, 1, 12)).tolist()
    good += good[:40] + [good[0]] * 50
    odd = [None, [None] + good[0][1:], [math.nan] + good[0][1:], [math.inf] + good[0][1:]]
    got = whiten(spark.createDataFrame(_rows(good + odd), SCHEMA)).toPandas()
    x, fit, values, vectors = _expected(good)
    n, sums = len(fit), fit.sum(axis=0)
    assert sorted(got.vec_id.unique()) == list(range(len(good))) and set(got.n) == {n} and set(got.x) == {"b"}
    total = np.cov(fit.T, bias=True).trace()
    for k in range(4):
        part = got[got.component == k + 1].set_index("vec_id").sort_index()
        want = (x - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        assert min(np.abs(part.whitened - s * want).max() for s in (1, -1)) < 1e-9
        assert np.allclose(part.explained, values[k] / total, rtol=1e-12) and part.identity_error.max() < 1e-9
        assert [int(d) for d in part.distance] == [int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(r, sums))) for r in x]


def test_equal_variances_give_all_their_components(spark):
    axes = [s * np.eye(6)[i] * (2 if i < 3 else 1) for i in range(6) for s in (1, -1)]
    got = whiten(spark.createDataFrame(_rows([a.tolist() for a in axes]), SCHEMA), wanted=6).toPandas()
    shares = got.groupby("component").explained.first().tolist()
    assert np.allclose(shares, [4 / 15] * 3 + [1 / 15] * 3) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1, 2]], 0), ([[1, 2]] * 5, 0), ([None, []], 0),
                                                 ([[0, 0, 1], [0, 0, 2], [0, 0, 5]], 1), ([[1], [1, 1], [3]], 2)])
def test_few_directions_give_few_components(spark, vectors, components):
    got = whiten(spark.createDataFrame(_rows(vectors), SCHEMA))
    assert {r["component"] for r in got.collect()} == set(range(1, components + 1))
    assert got.columns == ["vec_id", "embedding", "x", "component", "n", "distance", "whitened", "explained", "identity_error"]
