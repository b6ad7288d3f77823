"""Near-duplicate vectors against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from hazmart.llm import near_vectors


def brute_force(vectors: list) -> dict:
    able = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    group, links = list(range(len(vectors))), [0] * len(vectors)
    for x, i in enumerate(able):
        for j in able[:x]:
            a, b = np.array(vectors[i], np.float64), np.array(vectors[j], np.float64)
            if len(a) == len(b):
                a, b = a / np.abs(a).max(), b / np.abs(b).max()
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                    links[i] += 1
                    links[j] += 1
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
    return {i: (links[i], group[i], group[i] == i) for i in range(len(vectors))}


def made_up(seed: int) -> list:
    rng = np.random.default_rng(seed)
    vectors = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    vectors += [[1e300] * 16, [1e-300] * 16]
    bases = rng.normal(size=(40, 16))
    for base in bases:
        for _ in range(rng.integers(1, 12)):
            vectors.append((base + rng.normal(size=16) * rng.choice([0, 0.1, 0.25, 0.4])).tolist())
    crowd = rng.normal(size=16)
    return vectors + [(crowd + rng.normal(size=16) * 0.1).tolist() for _ in range(700)]


@pytest.mark.parametrize("seed", [1])
def test_links_and_groups(spark, seed):
    vectors = made_up(seed)
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(rows).collect()}
    expected = brute_force(vectors)
    assert set(got) == set(expected)
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(x[0] for x in got.values()) >= 0.99 * sum(x[0] for x in expected.values())
    assert sum(got[i] == expected[i] for i in got) >= 0.99 * len(got)


def test_nothing_to_compare(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in near_vectors.near_vectors(rows).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0
