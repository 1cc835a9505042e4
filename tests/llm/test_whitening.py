"""Whitening against numpy on the whole matrix, and the spectral solver against a direct one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketforge.llm import spectral, whitening

SCHEMA = "embedding array<float>, component string, vec_id long"


def made_up_vectors(rng, count: int, width: int) -> np.ndarray:
    mixed = rng.standard_normal((count, width)) @ np.diag(0.9 ** np.arange(width)) @ rng.standard_normal((width, width))
    return (mixed / 4 + 3).astype(np.float32)


@pytest.mark.parametrize("width", [3, 20])
def test_components_match_the_whole_matrix(spark, width):
    vectors = made_up_vectors(np.random.default_rng(width), 400, width)
    rows = [(vector.tolist(), "clash", k) for k, vector in enumerate(vectors)]
    rows += rows[:50] * 3 + [(vectors[0].tolist(), "clash", None), (vectors[1].tolist(), "clash", 7)]
    unusable = [None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [1.0, 2.0], []]
    odd = [(vector, "clash", 1000 + k) for k, vector in enumerate(unusable)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()

    x = [[int(math.floor(64 * float(c))) + 1_000_000 for c in vector] for vector in vectors.astype(float)]
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(axis=0)
    z = fit - sums / n
    values, directions = np.linalg.eigh(z.T @ z / n)
    values, directions = values[::-1], directions[:, ::-1]

    shown = min(16, width)
    assert len(found) == len(rows) * shown and (found.n == n).all()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-8
    assert found.vec_id.max() == 399 and found.vec_id.isna().sum() == shown
    for component in range(1, shown + 1):
        mine = found[(found.component == component) & found.vec_id.between(8, 399)].drop_duplicates("vec_id").sort_values("vec_id")
        expected = (np.array(x)[8:] - sums / n) @ directions[:, component - 1] / math.sqrt(values[component - 1])
        sign = np.sign(expected @ mine.whitened.to_numpy())
        assert np.allclose(mine.whitened * sign, expected, atol=1e-7)
        assert np.allclose(mine.explained, values[component - 1] / values.sum(), rtol=1e-9)
        assert mine.deviation.tolist() == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x[8:]]


def test_vectors_without_variance_give_no_rows(spark):
    frame = spark.createDataFrame([([1.0, 2.0], "", 1), ([1.0, 2.0], "", 2), (None, "", 3)], SCHEMA)
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("embedding is null")).schema == whitening.whiten(frame).schema


def test_flat_directions_are_left_out(spark):
    frame = spark.createDataFrame([([float(k), 2.0 * k, 5.0], "", k) for k in range(20)], SCHEMA)
    found = whitening.whiten(frame).toPandas()
    assert set(found.component) == {1} and np.isclose(found.whitened.std(ddof=0), 1)


def test_deviations_that_overflow_are_null():
    model = whitening.Whitening(1 << 33, (0, 0), np.eye(2), np.ones(2))
    assert model.deviations(np.array([[0, 0], [1, 0], [0, -3]])) == [0, None, None]
    high = whitening.Whitening(1 << 33, (1 << 70, 1), np.eye(2), np.ones(2))
    assert high.deviations(np.array([[1 << 37, 0], [1 << 37, 1]])) == [1, None]


@pytest.mark.parametrize("values", [[3.0], [1, 2, 3], [5] * 4 + [1] * 5 + [0] * 3, 10.0 ** -np.arange(14), [0, 0], [-2, 0, 2]])
def test_eigen_pairs(values):
    rng = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    for basis in (np.eye(len(values)), turn):
        matrix = basis @ np.diag(np.array(values, float)) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = spectral.eigen_pairs(matrix)
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * max(1, np.abs(values).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
