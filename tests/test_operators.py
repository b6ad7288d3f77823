"""Operators checked against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from hazmart import jobs
from hazmart.operators.relational import rank_top_k_with_ties, with_group_total
from hazmart.plans.hierarchy import supplier_parent_rollup

AS_OF = dt.date(2025, 6, 15)


def _brute_rank(rows, k):
    out = set()
    groups = {}
    for g, key, v in rows:
        groups.setdefault(g, []).append((key, v))
    for g, items in groups.items():
        for key, v in items:
            if v is None:
                continue
            rank = 1 + sum(1 for _, w in items if w is not None and w > v)
            if rank <= k:
                out.add((g, key, v, rank))
    return out


def test_top_k_with_ties_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"
        value = None if rnd.random() < 0.05 else rnd.randrange(30)
        rows.append((group, i, value))
    df = spark.createDataFrame(rows, "grp string, key long, value long")
    got = {tuple(r) for r in rank_top_k_with_ties(df, ["grp"], "value", 5, "rnk", salt_buckets=8)
           .select("grp", "key", "value", "rnk").collect()}
    assert got == _brute_rank(rows, 5)


def test_global_top_k_with_ties_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("all", i, rnd.randrange(50)) for i in range(500)]
    df = spark.createDataFrame(rows, "grp string, key long, value long").drop("grp")
    got = {("all", *tuple(r)) for r in rank_top_k_with_ties(df, [], "value", 20, "rnk")
           .select("key", "value", "rnk").collect()}
    assert got == _brute_rank(rows, 20)


def test_group_total_skips_nulls_and_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 4), (None, 9)], "k string, v long")
    got = sorted((r["k"] or "-", r["t"]) for r in with_group_total(df, "k", "v", "t").collect())
    assert got == [("-", None), ("a", 1), ("a", 1), ("b", 4)]


def test_group_total_salts_a_hot_key_without_changing_totals(spark):
    rows = [("hot", i % 7) for i in range(3000)] + [(f"k{i}", i) for i in range(200)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    previous = spark.conf.get("hazmart.hotKeyRows", None)
    spark.conf.set("hazmart.hotKeyRows", "100")
    try:
        got = with_group_total(df, "k", "v", "t").collect()
    finally:
        if previous is None:
            spark.conf.unset("hazmart.hotKeyRows")
        else:
            spark.conf.set("hazmart.hotKeyRows", previous)
    expected = {}
    for k, v in rows:
        if k is not None:
            expected[k] = expected.get(k, 0) + v
    assert len(got) == len(rows)
    assert all(r["t"] == (expected[r["k"]] if r["k"] is not None else None) for r in got)


def test_parent_rollup_handles_chains_cycles_and_missing_parents(spark):
    # supplier -> parent; 4 and 5 form a cycle that 6 runs into, 8 points at itself,
    # 7's parent is not a supplier of the table.
    links = [(1, 2), (2, 3), (3, None), (4, 5), (5, 4), (6, 4), (7, 999), (8, 8), (9, 1)]
    df = spark.createDataFrame(links, "supplier_id long, parent_supplier_id long")
    got = {r["supplier_id"]: (r["top_supplier_id"], r["depth"]) for r in supplier_parent_rollup(df).collect()}
    assert got == {1: (3, 2), 2: (3, 1), 3: (3, 0), 4: (4, None), 5: (4, None), 6: (4, None),
                   7: (7, 0), 8: (8, None), 9: (3, 3)}


def test_parent_rollup_follows_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(300, None)]
    df = spark.createDataFrame(links, "supplier_id long, parent_supplier_id long")
    got = {r["supplier_id"]: (r["top_supplier_id"], r["depth"]) for r in supplier_parent_rollup(df).collect()}
    assert got[1] == (300, 299) and got[150] == (300, 150) and got[300] == (300, 0)


def test_approximate_distinct_orders_within_ten_percent(spark, sf001):
    approx = {(r["warehouse_label"], r["month_start"]): (r["lines"], r["orders_estimate"])
              for r in jobs.approx_distinct_orders(spark, sf001, as_of=AS_OF).collect()}
    exact = {(r["warehouse_label"], r["month_start"]): (r["lines"], r["orders"])
             for r in jobs.monthly_hazmat_shipments(spark, sf001, as_of=AS_OF).collect()}
    assert approx.keys() == exact.keys()
    for key, (lines, estimate) in approx.items():
        assert lines == exact[key][0]
        assert abs(estimate - exact[key][1]) <= 0.1 * exact[key][1]


def test_approximate_quantiles_meet_the_rank_bound(spark, sf001):
    tags = {r["product_id"]: r["hazard_class"] for r in spark.read.parquet(f"{sf001}/hazmat_classification.parquet")
            .groupBy("product_id").agg(F.max("hazard_class").alias("hazard_class")).collect()}
    groups: dict = {}
    for r in jobs.shipping_details(spark, sf001, as_of=AS_OF).where(F.col("tran_qty").isNotNull()).collect():
        groups.setdefault(tags.get(r["item_number"]), []).append(r["tran_qty"])
    result = jobs.approx_pick_quantiles(spark, sf001, as_of=AS_OF).collect()
    assert {r["hazard_class"] for r in result} == set(groups)
    for r in result:
        values = groups[r["hazard_class"]]
        assert r["picks"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            below = sum(1 for x in values if x < v) / len(values)
            at_or_below = sum(1 for x in values if x <= v) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_products_are_exactly_those_over_one_percent(spark, sf001):
    lines = Counter(r["item_number"] for r in jobs.shipping_details(spark, sf001, as_of=AS_OF).collect())
    total = sum(lines.values())
    got = {r["item_number"]: r["est_share"] for r in jobs.approx_heavy_products(spark, sf001, as_of=AS_OF).collect()}
    assert set(got) == {i for i, n in lines.items() if n / total >= 0.01}
    for item, share in got.items():
        assert abs(share - lines[item] / total) <= 0.1 * lines[item] / total
