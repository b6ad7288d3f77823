"""Targets against the stated rule carried out step by step, and copies that meet them."""

from __future__ import annotations

import re

import pytest

from hazmart.llm import mixing


def stated_targets(sizes: dict, weights=(5, 2, 1), share=1.5) -> dict:
    """Shares by weight; what is above twice a source's size is shared out again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, rest = set(), share * sum(sizes.values())
    while True:
        open_names = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_names)
        part = {s: rest * weight[s] / total for s in open_names}
        above = [s for s in open_names if part[s] > 2 * sizes[s]]
        if not above:
            return part | {s: 2 * sizes[s] for s in full}
        full |= set(above)
        rest = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 0) for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string, size int")


SETS = {
    "even": [("w " * (10 + i % 90), f"s{i % 7}") for i in range(2000)],
    "hot": [("w " * (1 + i * 37 % 300), "big" if i % 3 else f"s{i % 20}") for i in range(3000)],
    "odd": [(None, "a"), ("", "b"), ("one", None), ("two words", None), ("x " * 5000, "c"), ("x\u00a0y z\x0b", "é"), ("x " * 9, "c"), ("x " * 9, "c")],
    "single": [("a b c", "only")],
    "nothing": [("", "a"), (None, None)],
}


@pytest.mark.parametrize("name", SETS)
def test_mix_meets_the_targets(spark, name):
    rows = SETS[name]
    got = mixing.mix(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    sizes, taken = {}, {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][0] or ""))
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    targets = stated_targets(sizes) if sum(sizes.values()) else dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert abs(taken[r.source] - r.target) <= 1


def test_reruns_agree_and_copies_are_mostly_whole(spark):
    docs = documents(spark, SETS["hot"])
    first = {r.doc_id: r for r in mixing.mix(docs).collect()}
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5)).collect()}
    assert {i: r.taken for i, r in first.items()} == again
    parts = [r for r in first.values() if r.taken % r.size]
    assert len(parts) <= len({r.source for r in first.values()})


def test_empty_table(spark):
    assert mixing.mix(documents(spark, SETS["even"]).limit(0)).count() == 0
