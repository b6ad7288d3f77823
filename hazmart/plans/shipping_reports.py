"""Breakdowns of hazardous picks, built on ``shipping_details``.

The shipping rows are taken as they stand: a pick matched to two order ids
or two bin indicators counts in each row. Product-level hazard class and UN
number are each product's maximum over all its declarations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazmart.functions.scalars import DEFAULT_MONTHS, LIVE_ORDER_TYPES, resolve_as_of
from hazmart.operators.relational import drop_members, join_per_key, rank_top_k_with_ties
from hazmart.plans.classification import product_attribute
from hazmart.plans.inventory import quantity_on_hand
from hazmart.plans.shipping import pick_line_projection, hazardous_picks, matched_picks, shipping_details
from hazmart.sources.tables import Inputs


def _tagged_shipping(inputs: Inputs, as_of, months: int, attribute: str) -> DataFrame:
    tags = product_attribute(inputs["hazmat_classification"], attribute).withColumnRenamed(
        "product_id", "item_number")
    return join_per_key(shipping_details(inputs, as_of, months), tags, "item_number", "left")


def monthly_hazmat_shipments(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per warehouse label and month: lines, distinct orders, distinct products and quantity."""
    return shipping_details(inputs, as_of, months).groupBy("warehouse_label", "month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("item_number").alias("products"),
        F.sum("tran_qty").alias("qty"),
    )


def shipments_by_hazard_class_month(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per product hazard class and month across warehouses: lines, quantity and orders."""
    return _tagged_shipping(inputs, as_of, months, "hazard_class").groupBy("hazard_class", "month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tran_qty").alias("qty"),
        F.countDistinct("order_number").alias("orders"),
    )


def shipments_by_un_number(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per product UN number over the window: lines, quantity, orders and products."""
    return _tagged_shipping(inputs, as_of, months, "un_number").groupBy("un_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tran_qty").alias("qty"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("item_number").alias("products"),
    )


def _monthly_qty(inputs: Inputs, as_of, months: int) -> DataFrame:
    return shipping_details(inputs, as_of, months).groupBy("warehouse_label", "month_start").agg(
        F.sum("tran_qty").alias("qty"))


def shipments_month_over_month(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Monthly quantity per warehouse label against the calendar month just before.

    The window runs over the monthly aggregate (at most one row per label
    and month), so no task ever holds raw pick rows of a whole warehouse.
    """
    monthly = _monthly_qty(inputs, as_of, months)
    by_label = Window.partitionBy("warehouse_label").orderBy("month_start")
    prev_month = F.lag("month_start").over(by_label)
    prev_qty = F.when(prev_month == F.add_months(F.col("month_start"), -1), F.lag("qty").over(by_label))
    out = monthly.withColumn("prev_qty", prev_qty)
    return out.select("warehouse_label", "month_start", "qty", "prev_qty",
                      (F.col("qty") - F.col("prev_qty")).alias("change"))


def shipments_running_total(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Cumulative monthly quantity per warehouse label through the window."""
    monthly = _monthly_qty(inputs, as_of, months).withColumn("qty", F.coalesce("qty", F.lit(0)).cast("bigint"))
    upto = Window.partitionBy("warehouse_label").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("warehouse_label", "month_start", "qty", F.sum("qty").over(upto).alias("running_qty"))


def top_shipped_products(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS, k: int = 20) -> DataFrame:
    """The ``k`` products picked in the largest quantity over the window, ties kept."""
    per_item = shipping_details(inputs, as_of, months).groupBy("item_number").agg(
        F.sum("tran_qty").alias("total_qty"), F.countDistinct("order_number").alias("orders"))
    ranked = rank_top_k_with_ties(per_item, [], "total_qty", k, "qty_rank")
    return ranked.select("item_number", "total_qty", "orders", "qty_rank")


def order_hazard_class_mix(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per order, the distinct hazard classes picked together, for segregation checks.

    The class set of an order is bounded by the number of distinct hazard
    classes, so collecting it per order is safe.
    """
    tagged = _tagged_shipping(inputs, as_of, months, "hazard_class")
    out = tagged.groupBy("order_number").agg(
        F.countDistinct("item_number").alias("products"),
        F.array_sort(F.collect_set("hazard_class")).alias("hazard_classes"),
        F.sum("tran_qty").alias("qty"),
    )
    return out.select("order_number", "products", "hazard_classes",
                      F.size("hazard_classes").alias("class_count"), "qty")


def orders_over_hazmat_limit(inputs: Inputs, limit: int, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Orders whose hazardous pick total is strictly greater than ``limit``."""
    per_order = shipping_details(inputs, as_of, months).groupBy("order_number").agg(
        F.sum("tran_qty").alias("total_hazmat_qty"), F.count(F.lit(1)).alias("lines"))
    return per_order.where(F.col("total_hazmat_qty") > F.lit(int(limit)))


def hu_indicator_split(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Monthly lines and quantity split by the bin's handling-unit indicator."""
    return shipping_details(inputs, as_of, months).groupBy("month_start", "hu_indicator").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tran_qty").alias("qty"))


def order_type_mix(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS,
                   live_types: Sequence[int] = LIVE_ORDER_TYPES) -> DataFrame:
    """Hazardous picks per order type (live or not, NULL included) and month."""
    as_of = resolve_as_of(as_of)
    matched = matched_picks(hazardous_picks(inputs, as_of, months), inputs, order_types=None)
    rows = matched.select(*pick_line_projection([F.col("item_number").alias("hazmat_product_id"), "type_id"]))
    return rows.distinct().groupBy("type_id", "month_start").agg(
        F.coalesce(F.col("type_id").isin(list(live_types)), F.lit(False)).alias("live"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("tran_qty").alias("qty"),
    ).select("type_id", "month_start", "live", "lines", "qty")


def shipped_not_stocked(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Products picked in the window that have no positive stock now."""
    stocked = quantity_on_hand(inputs).select(F.col("product_id").alias("item_number"))
    picks = drop_members(shipping_details(inputs, as_of, months), stocked, "item_number")
    return picks.groupBy("item_number").agg(
        F.sum("tran_qty").alias("qty"), F.count(F.lit(1)).alias("lines"),
        F.max("started_at").alias("last_started_at"))

