"""Single picks and orders of hazardous products: papers for carriers, picks that reports leave out, and recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import DEFAULT_MONTHS, LIVE_ORDER_TYPES, PICK_TRAN_TYPE, resolve_as_of
from hazmart.operators.relational import join_per_key, keep_members
from hazmart.plans.shipping import hazardous_picks, shipping_details, shipping_with_warehouse
from hazmart.sources.tables import Inputs

REJECTED_COLUMNS: tuple[str, ...] = (
    "tran_log_id", "started_at", "logged_at", "warehouse_id", "location_id", "control_number", "item_number", "tran_qty",
)


def rejected_picks(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Hazardous picks that the shipping table leaves out because their bin, order or warehouse is unknown, with all ``reasons``.

    Picks of orders that are known, but never as a live one, are left out of reports on purpose and aren't listed.
    Each lookup has one row per key, so no pick is repeated.
    """
    picks = hazardous_picks(inputs, as_of, months).select(*REJECTED_COLUMNS).dropDuplicates(["tran_log_id"])
    bins = inputs.lookup("bin_location").select("warehouse_id", "location_id").distinct().withColumn("_bin", F.lit(True))
    sites = inputs.lookup("warehouse_site").select("warehouse_id").distinct().withColumn("_site", F.lit(True))
    live = F.coalesce(F.col("type_id").isin(list(LIVE_ORDER_TYPES)), F.lit(False))
    orders = inputs["warehouse_order"].groupBy(F.col("order_number").alias("control_number")).agg(F.max(live).alias("_live"))
    known = picks.join(bins, ["warehouse_id", "location_id"], "left").join(sites, "warehouse_id", "left")
    known = join_per_key(known, orders, "control_number", "left").where(F.coalesce("_live", F.lit(True)))
    reasons = F.array_compact(F.array(
        F.when(F.col("_bin").isNull(), "no_bin"), F.when(F.col("_live").isNull(), "no_order"), F.when(F.col("_site").isNull(), "no_warehouse")))
    return known.select(*REJECTED_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def dangerous_goods_manifest(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """One paper per order: its hazardous products with what is declared for them, and the quantity picked.

    Every grouping starts with the columns of the one before, and each makes the rows fewer: log rows, then products
    of an order, then orders. So an order with very many picks is summed by many tasks, and its paper has one line per product.
    """
    order_ids = F.array_distinct(F.flatten(F.collect_set("order_ids"))).alias("order_ids")
    picked = [F.min("first_picked_at").alias("first_picked_at"), F.max("last_picked_at").alias("last_picked_at")]
    picks = shipping_details(inputs, as_of, months).groupBy("order_number", "item_number", "tran_log_id").agg(
        F.collect_set("order_id").alias("order_ids"), F.max("tran_qty").alias("qty"),
        F.min("started_at").alias("first_picked_at"), F.max("started_at").alias("last_picked_at"))
    products = picks.groupBy("order_number", "item_number").agg(order_ids, F.sum("qty").alias("qty"), *picked)
    attributes = ["un_number", "hazard_class", "packing_group", "haz_weight"]
    declared = inputs["hazmat_classification"].groupBy(F.col("product_id").alias("item_number")).agg(*[F.max(a).alias(a) for a in attributes])
    lines = join_per_key(products, declared, "item_number")
    incomplete = (F.col("un_number").isNull() | F.col("hazard_class").isNull()).cast("int")
    papers = lines.groupBy("order_number").agg(
        order_ids, *picked, F.array_sort(F.collect_list(F.struct("item_number", *attributes, "qty"))).alias("lines"),
        F.sum(incomplete).cast("int").alias("incomplete_lines"))
    return papers.withColumn("order_ids", F.array_sort("order_ids"))


def recall_trace(inputs: Inputs, reason: str = "Safety recall") -> DataFrame:
    """Where recalled hazardous products are: each bin that holds them, and each order that they were ever picked for.

    Recalled are products that the catalog has discontinued for ``reason``.
    """
    reasons = inputs.lookup("code_lookup").where((F.col("code_type") == "discontinued_reason") & (F.col("label") == reason))
    recalled = keep_members(inputs["catalog_product"], reasons, "discontinued_reason_id", "code_id").select(F.col("stock_product_id").alias("product_id"))
    recalled = keep_members(recalled.where("product_id is not null").distinct(), inputs["hazmat_classification"], "product_id")
    no_orders = F.lit(None).cast("array<string>").alias("store_order_numbers")
    bins = keep_members(inputs["stored_item"].distinct(), recalled, "product_id").groupBy(
        "product_id", "warehouse_id", F.col("location_id").alias("reference")).agg(F.sum("stored_qty").alias("quantity"))
    picks = inputs["tran_log"].where(F.col("tran_type") == PICK_TRAN_TYPE).withColumnRenamed("item_number", "product_id")
    picks = keep_members(picks, recalled, "product_id").dropDuplicates(["tran_log_id"]).groupBy(
        "product_id", "warehouse_id", F.col("control_number").alias("reference")).agg(
        F.sum("tran_qty").alias("quantity"), F.max("started_at").alias("last_picked_at"))
    numbers = keep_members(inputs["warehouse_order"], picks, "order_number", "reference").groupBy(
        F.col("order_number").alias("reference")).agg(F.array_sort(F.collect_set("store_order_number")).alias("store_order_numbers"))
    orders = picks.join(numbers, "reference", "left").withColumn("store_order_numbers", F.coalesce("store_order_numbers", F.array().cast("array<string>")))
    columns = ["product_id", "warehouse_id", "reference", "quantity", "last_picked_at", "store_order_numbers"]
    bins = bins.select("*", F.lit(None).cast("timestamp_ntz").alias("last_picked_at"), no_orders)
    both = bins.select(F.lit("bin").alias("place"), *columns).unionByName(orders.select(F.lit("order").alias("place"), *columns))
    return both.select("product_id", "place", *columns[1:])


def restated_shipments(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each month's hazardous picks per warehouse as first published, and as known now.

    A month is published at its end, with the picks that had arrived by then; those of months not yet published are left
    out. Picks and deliveries meet by log id, which no key repeats often, and are summed before the last shuffle.
    """
    as_of = resolve_as_of(as_of)
    published_at = F.add_months("month_start", 1)
    picks = shipping_with_warehouse(inputs, as_of, months).where(published_at <= F.lit(as_of))
    picks = picks.select("tran_log_id", "warehouse_id", "month_start", "tran_qty").dropDuplicates(["tran_log_id"])
    arrivals = inputs["log_delivery"].groupBy("tran_log_id").agg(F.min("arrived_at").alias("arrived_at"))
    in_time = F.col("arrived_at") < published_at.cast("timestamp_ntz")
    qty, none = F.coalesce("tran_qty", F.lit(0)), F.lit(0).cast("bigint")
    return picks.join(arrivals, "tran_log_id", "left").groupBy("warehouse_id", "month_start").agg(
        F.count_if(in_time).alias("picks_published"), F.count(F.lit(1)).alias("picks_now"),
        F.coalesce(F.sum(F.when(in_time, qty)), none).alias("qty_published"), F.sum(qty).alias("qty_now"),
        F.max("arrived_at").alias("last_arrived_at"))
