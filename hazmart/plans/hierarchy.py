"""Supplier hierarchy: the top parent of every supplier.

Parent links are followed with pointer jumping: every round joins the
current state with itself, so a node's pointer moves 1, 2, 4, ... links and
ceil(log2 N) rounds cover the longest possible path. Each round is one
equi-join on the pointer, distributed like any other join (a top parent
with many descendants is a hot key that adaptive skew-join splitting
handles). A supplier whose path runs into a cycle gets the smallest id on
that cycle as its top and no depth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.operators.relational import materialize


def supplier_parent_rollup(suppliers: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """One row per supplier: ``supplier_id``, ``top_supplier_id`` and ``depth`` (links followed).

    The top is the first supplier reached whose parent is NULL or not a
    supplier of the table (a supplier without a parent is its own top, depth 0).
    """
    nodes = suppliers.select("supplier_id", "parent_supplier_id").where(F.col("supplier_id").isNotNull())
    known = nodes.select(F.col("supplier_id").alias("parent_supplier_id")).distinct().withColumn("_known", F.lit(True))
    linked = nodes.join(known, "parent_supplier_id", "left")
    has_parent = F.col("_known").isNotNull()
    # State of a node x after k rounds: ptr = x moved 2^k links (a top stays on itself),
    # dist = real links followed, low = smallest id among the 2^k nodes starting at x.
    state = linked.select(
        F.col("supplier_id").alias("node"),
        F.when(has_parent, F.col("parent_supplier_id")).otherwise(F.col("supplier_id")).alias("ptr"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        F.col("supplier_id").alias("low"),
        (~has_parent).alias("is_top"),
    )
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2))))
    for i in range(rounds):
        step = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("next_ptr"),
                            F.col("dist").alias("next_dist"), F.col("low").alias("next_low"))
        state = state.join(step, "ptr", "inner").select(
            "node",
            F.col("next_ptr").alias("ptr"),
            (F.col("dist") + F.col("next_dist")).alias("dist"),
            F.least("low", "next_low").alias("low"),
            "is_top",
        )
        if (i + 1) % checkpoint_every == 0:
            state = materialize(state)
    # The pointer now sits on a top, or (for cycles) on the cycle, where the
    # pointer's own window of 2^rounds >= N nodes spans the whole cycle.
    target = state.select(F.col("node").alias("ptr"), F.col("is_top").alias("ptr_is_top"),
                          F.col("low").alias("cycle_low"))
    final = state.join(target, "ptr", "inner")
    return final.select(
        F.col("node").alias("supplier_id"),
        F.when(F.col("ptr_is_top"), F.col("ptr")).otherwise(F.col("cycle_low")).alias("top_supplier_id"),
        F.when(F.col("ptr_is_top"), F.col("dist").cast("int")).alias("depth"),
    )
