"""Near-duplicate documents against brute force over all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from hazmart.llm import near_documents
from hazmart.llm.hashing import mixed


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def groups_by_brute_force(texts: dict) -> dict:
    sets = {i: shingles(t or "") for i, t in texts.items()}
    group = {i: i for i in texts}
    ids = [i for i in texts if sets[i]]
    for x, a in enumerate(ids):
        for b in ids[:x]:
            common = sum((sets[a] & sets[b]).values())
            if common >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - common):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def corpus() -> dict:
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    texts = [None, "", " \n", "one", "one", "one two", "one  two\n", "a b c d e", "a b c d e f", "x " * 400, "x " * 380, "x " * 100]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(30, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(200)]
    for i in range(12):
        texts.append(" ".join(chain[i * 8:i * 8 + 100]))
    return dict(enumerate(texts))


def test_groups_equal_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_documents.near_duplicates(docs).collect()}
    expected = groups_by_brute_force(texts)
    assert got == {i: (g, g == i) for i, g in expected.items()}


def test_every_text_of_a_repeated_id_is_compared(spark):
    texts = {name: [f"{name}{i}" for i in range(100)] for name in "abc"}
    near = {name: " ".join([*words[:-1], "changed"]) for name, words in texts.items()}
    rows = [(1, " ".join(texts["a"])), (1, " ".join(texts["b"])), (1, " ".join(texts["c"])), (2, near["a"]), (3, near["b"]), (4, near["c"]), (5, "other")]
    got = near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}


def test_sketches_agree_as_often_as_the_weights_are_similar():
    rng = np.random.default_rng(4)
    elements = mixed(np.arange(60, dtype=np.uint64))
    a, b = rng.uniform(0.1, 4, 60), rng.uniform(0.1, 4, 60)
    agreed = []
    for salt in range(60):
        own = mixed(elements + np.uint64(salt * 1000))
        x, y = near_documents.dart_sketches(np.tile(own, 2), np.concatenate((a, b)), np.repeat([0, 1], 60), 2)
        agreed.append((x == y).mean())
    assert abs(np.mean(agreed) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_empty_table(spark):
    assert near_documents.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
