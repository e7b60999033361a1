"""Whitening of embeddings against a direct computation."""

from __future__ import annotations

import numpy as np

from meterworks.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def _check(rows, vectors, components):
    """Compare the result with NumPy's covariance of the distinct vectors."""
    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in vectors.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, ddof=0))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == len(vectors) * components
    sign = {}
    for row in sorted(rows, key=lambda r: -abs(r.whitened)):
        away = n * x[row.vec_id] - sums
        want = (away / n) @ directions[:, row.component - 1] / np.sqrt(values[row.component - 1])
        sign.setdefault(row.component, np.sign(want * row.whitened))
        assert np.isclose(row.whitened, want * sign[row.component], atol=1e-8)
        assert (row.n, row.deviation) == (n, (away**2).sum())
        assert np.isclose(row.explained, values[row.component - 1] / values.sum(), rtol=1e-9)
        assert row.identity_error < 1e-9


def test_whitened_vectors_equal_direct_computation(spark):
    random = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(random.standard_normal((300, 20)) * np.arange(1, 21))}
    vectors |= {1000 + i: vectors[0] for i in range(200)}
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    rows = [(i, v, "a", 1) for i, v in vectors.items()] + [(5000 + i, v, None, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    _check(whitened_vectors(frame).collect(), vectors, 16)
    _check(whitened_vectors(frame, components=3).collect(), vectors, 3)


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]):
        result = whitened_vectors(spark.createDataFrame(rows, SCHEMA))
        assert result.collect() == []
        assert result.columns[:2] == ["vec_id", "component"]


def test_whitening_of_fewer_components_and_large_entries(spark):
    vectors = {i: [float(i), 2.0 * i, 5.0] for i in range(9)}
    frame = spark.createDataFrame([(i, v, "", 0) for i, v in vectors.items()], SCHEMA)
    assert {r.component for r in whitened_vectors(frame).collect()} == {1}
    large = spark.createDataFrame([(i, [3e38 * (i % 2), 1.0 * i], "", 0) for i in range(9)], SCHEMA)
    rows = whitened_vectors(large).where("component = 1").collect()
    assert len(rows) == 9 and all(r.deviation is None for r in rows)
    assert np.isclose(np.var([r.whitened for r in rows]), 1)
