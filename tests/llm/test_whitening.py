"""Whitening against the eigenvectors of the covariance matrix, and on vectors that are hard to tell apart."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from hazmart.llm import whitening

SCHEMA = "vec_id long, x array<long>, component int"


def rows_of_vectors(x: np.ndarray) -> list[tuple]:
    return [(i, v.tolist(), 0) for i, v in enumerate(x)]


def whitened(spark, rows: list[tuple]) -> dict:
    return {(r.vec_id, r.component): r for r in whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


def test_components_equal_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    x = 1_000_000 + np.floor(rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) * 9).astype(np.int64)
    x = np.concatenate((x, np.repeat(x[:1], 300, axis=0)))  # copies of one vector don't move the mean
    got = whitened(spark, rows_of_vectors(x))
    unique = np.unique(x, axis=0)
    centred = unique - unique.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(unique))
    assert len(got) == 16 * len(x)
    for k in range(1, 17):
        expected = (x - unique.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        found = np.array([got[i, k].whitened for i in range(len(x))])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-7
        assert abs(got[0, k].explained - values[-k] / values.sum()) < 1e-12
    n, total = len(unique), unique.sum(axis=0)
    assert all(got[i, 1].deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], total)) for i in range(50))
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-12


def test_small_directions_keep_their_precision(spark):
    rng = np.random.default_rng(5)
    sizes = np.array([10 ** 8, 10 ** 5, 40])
    x = np.floor(rng.normal(size=(600, 3)) * sizes).astype(np.int64)
    x[:, 2] += x[:, 0]  # the smallest direction lies between two large columns
    got = whitened(spark, rows_of_vectors(x))
    y = np.unique(x, axis=0)
    exact = [[sum(Fraction(int(a)) * int(b) for a, b in zip(y[:, i], y[:, j])) / len(y) - Fraction(int(y[:, i].sum()) * int(y[:, j].sum()), len(y) ** 2)
              for j in range(3)] for i in range(3)]
    determinant = sum(exact[0][i] * (exact[1][(i + 1) % 3] * exact[2][(i + 2) % 3] - exact[1][(i + 2) % 3] * exact[2][(i + 1) % 3]) for i in range(3))
    variance = sum(exact[i][i] for i in range(3))
    product = np.prod([got[0, k].explained for k in (1, 2, 3)])
    assert abs(product / float(determinant / variance ** 3) - 1) < 1e-4
    assert got[0, 1].identity_error < 1e-4


def test_constant_and_dependent_columns_give_no_component(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 1000, (200, 2))
    x = np.stack([x[:, 0], x[:, 1], x[:, 0] + x[:, 1], np.full(200, 5)], axis=1)
    got = whitened(spark, rows_of_vectors(x))
    assert {k for _, k in got} == {1, 2} and got[0, 1].identity_error < 1e-9


def test_odd_rows(spark):
    rows = [(1, [1, 2], 0), (1, [1, 2], 0), (None, [3, 5], 0), (4, None, 0), (5, [1, None], 0), (6, [], 0), (7, [1, 2, 3], 0), (8, [9, 1], 0)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).where("component = 1").collect()
    assert sorted((r.vec_id or 0, r.n) for r in found) == [(0, 3), (1, 3), (1, 3), (8, 3)]
    for few in ([], [(1, [1, 2], 0)], [(1, [1, 2], 0), (2, [1, 2], 0)], [(1, None, 0)]):
        assert whitened(spark, few) == {}
