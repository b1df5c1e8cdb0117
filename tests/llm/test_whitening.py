"""Whitened vectors against numpy's eigenvectors, on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import queries, whitening
from ledgerlens.llm.leading_components import eigenvalues_above, leading_components


@pytest.mark.parametrize("dimensions", [1, 2, 7, 40])
def test_components_match_eigenvectors(dimensions):
    rng = np.random.default_rng(dimensions)
    data = rng.normal(size=(90, dimensions)) * rng.uniform(0.01, 100, dimensions)
    covariance = np.cov(data.T, bias=True).reshape(dimensions, dimensions)
    values, vectors = leading_components(covariance, 4)
    expected, directions = np.linalg.eigh(covariance)
    expected, directions = expected[::-1][:4], directions[:, ::-1][:, :4]
    assert np.allclose(values, expected, rtol=1e-11)
    assert np.allclose(np.abs(np.diag(vectors @ directions)), 1, atol=1e-9)
    assert eigenvalues_above(covariance, 0) == dimensions
    assert [eigenvalues_above(covariance, v * 0.999999) for v in expected] == list(range(1, len(expected) + 1))


def test_equal_and_missing_eigenvalues():
    values, vectors = leading_components(np.diag([2.0, 5.0, 5.0, 5.0, 0.0]), 4)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert len(leading_components(np.diag([3.0, 0.0, 0.0]), 4)[0]) == 1
    assert len(leading_components(np.zeros((3, 3)), 4)[0]) == 0


def _expected(rows: list[tuple]) -> dict:
    """``{(id, component): (|whitened|, explained, deviation)}`` by numpy, and the number of distinct vectors."""
    usable = [(i, [float(c) for c in v]) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    grid = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in usable}
    distinct = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    out = {}
    for i, x in grid.items():
        for k in range(1, 5):
            whitened = (x - sums / n) @ directions[:, -k] / values[-k] ** 0.5
            out[i, k] = abs(whitened), values[-k] / values.sum(), sum(int(c) ** 2 for c in n * x - sums)
    return out, n


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_embeddings_are_whitened(spark, request, sample):
    folder = request.getfixturevalue(sample)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected, n = _expected(rows)
    found = queries.whitened_embeddings(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        size, explained, deviation = expected[r.vec_id, r.component]
        assert abs(abs(r.whitened) - size) < 1e-8 and abs(r.explained - explained) < 1e-9
        assert r.deviation == deviation and r.n == n and r.identity_error < 1e-9


def test_odd_vectors(spark):
    """A repeated vector counts once; vectors of another length, or with gaps, are left out."""
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [-1.0, 0.001]), (4, None), (5, [1.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "id long, vector array<double>, whitened int")
    found = whitening.whiten(table).collect()
    assert sorted(((r.id, r.component) for r in found), key=str) == sorted([(i, k) for i in (1, 2, 2, None) for k in (1, 2)], key=str)
    assert {r.n for r in found} == {3} and abs(sum({r.component: r.explained for r in found}.values()) - 1) < 1e-12
    assert whitening.whiten(table.where("id = 2")).count() == 0
    assert whitening.whiten(table.where("vector is null")).count() == 0


def test_large_deviations_stay_exact():
    assert whitening._squared_lengths(np.array([[3 << 40, 1], [0, 2]])) == [(3 << 40) ** 2 + 1, 4]
