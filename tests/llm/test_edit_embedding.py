"""Fingerprints of edited texts, and the groups found by them against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hazmart.llm import edit_embedding
from test_near_documents import groups_by_brute_force


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n)]


def alike(a: str, b: str) -> float:
    differing = np.bitwise_count(edit_embedding.fingerprint(a) ^ edit_embedding.fingerprint(b)).sum()
    return max(0.0, 1 - 2 * int(differing) / edit_embedding.BITS)


def test_likeness_falls_with_the_number_of_edits():
    rng = random.Random(2)
    rows = []
    for _ in range(40):
        text = words(rng, 400)
        few, many = list(text), list(text)
        few[rng.randrange(400)] = "changed"
        for i in rng.sample(range(400), 80):
            many[i] = "changed"
        rows.append([alike(" ".join(text), " ".join(x)) for x in (text, few, text[:200] + words(rng, 200), many, words(rng, 400))])
    equal, few, half, many, unrelated = np.array(rows).T
    assert equal.min() == 1 and np.median(few) > 0.95
    assert 0.3 < half.min() and half.max() < 0.7 and unrelated.max() < 0.25
    assert np.median(few) > np.median(many) > np.median(unrelated)


def test_the_walk_leaves_every_character_as_its_coins_say():
    text = np.array([ord(c) for c in "a walk over  characters é 日"])
    ends = edit_embedding.walk(text)
    assert (np.diff(ends) > 0).all() and (ends[text == 32] % edit_embedding.BLANK_STEPS == 0).all()
    long = np.tile(text, 50)
    assert (edit_embedding.walk(long)[:len(text)] == ends).all()


def test_places_are_shared_by_similar_lengths():
    a, b = edit_embedding.places(10_000), edit_embedding.places(9_000)
    assert a.max() < 10_000 and abs(np.mean(a == b) - 0.9) < 0.05 and abs(a.mean() - 5_000) < 500


def test_groups_equal_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "one", "one", "\U0001f600 é" * 10]
    for _ in range(40):
        text = words(rng, rng.randrange(80, 400))
        texts.append(" ".join(text))
        for _ in range(rng.randrange(4)):
            copy = list(text)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    prints = edit_embedding.with_fingerprint(documents.select("doc_id", "text"), "text", "bits").withColumn("text_sha256", F.sha2("text", 256))
    found = {r.doc_id: r.component_id for r in edit_embedding.near_duplicates(documents, prints).collect()}
    expected = groups_by_brute_force(dict(enumerate(texts)))
    assert found == expected


def test_column_expressions_agree_with_the_bits(spark):
    rows = spark.createDataFrame([(1, "some text", "some other text"), (2, None, ""), (None, "x", "x")], "doc_id long, text string, other string")
    both = edit_embedding.with_fingerprint(edit_embedding.with_fingerprint(rows, "text", "a"), "other", "b")
    got = both.select("text", "other", edit_embedding.as_text("a").alias("a"), edit_embedding.likeness("a", "b").alias("near")).collect()
    assert len(got) == 3 and all(len(r.a) == 128 for r in got)
    assert all(abs(r.near - alike(r.text or "", r.other or "")) < 1e-12 for r in got)
    assert edit_embedding.with_fingerprint(rows.limit(0), "text", "a").count() == 0


def test_texts_that_begin_alike_have_the_fingerprints_they_have_alone():
    rng = random.Random(3)
    text = " ".join(words(rng, 200))
    others = ["", text, text[:500], text[:500] + " ".join(words(rng, 80)), "x" + text, text + " more", "\U0001f600"]
    for first in others:
        for other, found in zip(others, edit_embedding.fingerprints([first, *others])[1:]):
            assert (found == edit_embedding.fingerprint(other)).all()
