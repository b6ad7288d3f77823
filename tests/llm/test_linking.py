"""Documents that meet in a band are compared only if they can be similar."""

from __future__ import annotations

import random

from hazmart.llm import linking


def test_edited_copies_that_cannot_be_similar_leave_their_band(spark):
    rng = random.Random(6)
    base = [f"word{i}" for i in range(150)]
    rows = []
    for i in range(40):
        copy = list(base)
        for at in rng.sample(range(0, 150, 6), 10 if i else 0):
            copy[at] = f"edit{i}at{at}"
        rows.append((i, " ".join(copy), b"", [1]))
    near = list(base)
    near[70] = "near"
    rows += [(50, " ".join(near), b"", [1]), (50, "another text of this id", b"", [1])]
    items = spark.createDataFrame(rows, "id long, text string, sketch binary, bands array<int>")
    keys = items.selectExpr("id", "1L as band").distinct()
    sketches = items.select("id", "sketch", "bands").dropDuplicates(["id"])
    groups = spark.createDataFrame([], "id long, component_id long")
    left = linking._blocks(keys, sketches, groups, items.select("id", "text")).collect()
    assert sorted(r.id for r in left) == [0, 50]
