"""Approximate pick statistics for dashboards that trade exactness for one cheap pass.

Distinct counts use DataSketches HLL sketches (exact coupon lists while a
group is small, a fixed-size register array once it is large) and quantiles
use Spark's Greenwald-Khanna summaries; both merge partial sketches across
tasks, so group size never concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import DEFAULT_MONTHS
from hazmart.operators.relational import join_per_key
from hazmart.plans.classification import product_attribute
from hazmart.plans.shipping import shipping_details
from hazmart.sources.tables import Inputs


def approx_distinct_orders(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS,
                           lg_config_k: int = 14) -> DataFrame:
    """Per warehouse label and month: exact lines and an HLL sketch estimate of distinct orders.

    ``lg_config_k`` 14 gives 2^14 registers (relative error about 0.8%)
    and a sketch of a few kilobytes per group.
    """
    return shipping_details(inputs, as_of, months).groupBy("warehouse_label", "month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_number", lg_config_k)).cast("double").alias("orders_estimate"))


def approx_pick_quantiles(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS,
                          accuracy: int = 10_000) -> DataFrame:
    """Per product hazard class: pick count and approximate median and 95th percentile of quantity.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group.
    """
    tags = product_attribute(inputs["hazmat_classification"], "hazard_class").withColumnRenamed(
        "product_id", "item_number")
    picks = shipping_details(inputs, as_of, months).where(F.col("tran_qty").isNotNull())
    per_class = join_per_key(picks, tags, "item_number", "left").groupBy("hazard_class").agg(
        F.count(F.lit(1)).alias("picks"),
        F.percentile_approx("tran_qty", [0.5, 0.95], accuracy).alias("q"))
    return per_class.select("hazard_class", "picks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_heavy_products(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS,
                          min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the hazardous pick lines, with their share.

    Per-product line counts are exact (partial aggregation keeps even a hot
    product cheap); the total is a single scalar. The reported share is
    therefore exact, well inside any estimation tolerance.
    """
    lines = shipping_details(inputs, as_of, months).select("item_number")
    counts = lines.groupBy("item_number").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("item_number", F.lit(None).cast("double").alias("est_share")).limit(0)
    share = F.col("n").cast("double") / F.lit(float(total))
    return counts.where(share >= F.lit(min_share)).select("item_number", share.alias("est_share"))
