"""Dashboard breakdowns of hazardous stock, built on ``quantity_on_hand``.

All totals come from the quantity table, never from the location table,
whose rows repeat their measures once per profile and bin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import BIN_WAREHOUSE_IDS, DEFAULT_MONTHS, ntz_literal, resolve_as_of
from hazmart.operators.relational import drop_members, keep_members, rank_top_k_with_ties
from hazmart.plans.classification import product_attribute, product_hazard_profile
from hazmart.plans.inventory import quantity_on_hand, storage_locations
from hazmart.plans.shipping import shipping_details
from hazmart.sources.tables import Inputs


def _count(condition=None):
    return F.count(F.lit(1)) if condition is None else F.count(F.when(condition, F.lit(1)))


def stock_by_warehouse(inputs: Inputs) -> DataFrame:
    """Per warehouse: distinct products, quantity, available quantity, gross value and unpriced rows."""
    return quantity_on_hand(inputs).groupBy("warehouse_id", "warehouse_name").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"),
        F.sum("qty_available").alias("qty_available"),
        F.sum("gross_value").alias("gross_value"),
        _count(F.col("unit_wholesale").isNull()).alias("unpriced_rows"),
    )


def stock_by_owner_supplier(inputs: Inputs) -> DataFrame:
    """Per owning supplier (unknown owners as one group): products, warehouses, quantity and value."""
    return quantity_on_hand(inputs).groupBy("owner_supplier_id", "supplier_name").agg(
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"),
        F.sum("total_value").alias("total_value"),
    )


def _tagged_stock(inputs: Inputs, attribute: str) -> DataFrame:
    """Quantity rows tagged with their product's maximum value of one hazard attribute."""
    tags = product_attribute(inputs["hazmat_classification"], attribute)
    return quantity_on_hand(inputs).join(tags, "product_id", "left")


def stock_by_hazard_class(inputs: Inputs) -> DataFrame:
    """Per warehouse and product hazard class: products, quantity and gross value."""
    return _tagged_stock(inputs, "hazard_class").groupBy("warehouse_id", "hazard_class").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"),
        F.sum("gross_value").alias("gross_value"),
    )


def stock_by_un_number(inputs: Inputs) -> DataFrame:
    """Per product UN number across the network: products, warehouses and quantity on hand."""
    return _tagged_stock(inputs, "un_number").groupBy("un_number").agg(
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("qty_on_hand").alias("qty_on_hand"),
    )


def lithium_battery_stock(inputs: Inputs) -> DataFrame:
    """Per warehouse, stock of products whose strongest lithium-battery declaration is exactly ``Yes``."""
    lithium = product_attribute(inputs["hazmat_classification"], "lithium_battery").where(
        F.col("lithium_battery") == "Yes")
    stock = keep_members(quantity_on_hand(inputs), lithium, "product_id")
    return stock.groupBy("warehouse_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"),
        F.sum("gross_value").alias("gross_value"),
    )


def top_stock_value_per_warehouse(inputs: Inputs, k: int = 10) -> DataFrame:
    """The ``k`` most valuable products of each warehouse by summed gross value, ties kept."""
    values = quantity_on_hand(inputs).groupBy("warehouse_id", "product_id").agg(
        F.sum("gross_value").alias("stock_value"))
    ranked = rank_top_k_with_ties(values, ["warehouse_id"], "stock_value", k, "value_rank")
    return ranked.select("warehouse_id", "product_id", "stock_value", "value_rank")


def unpriced_hazmat_stock(inputs: Inputs) -> DataFrame:
    """Quantity rows without a wholesale price, to fix missing supplier prices."""
    return quantity_on_hand(inputs).where(F.col("unit_wholesale").isNull()).select(
        "product_id", "sku", "warehouse_id", "warehouse_name", "owner_supplier_id", "supplier_name",
        "qty_in_warehouse")


def unbinned_hazmat_stock(inputs: Inputs) -> DataFrame:
    """Product and warehouse pairs of hazardous stock with no storage bin listed."""
    pairs = quantity_on_hand(inputs).groupBy("product_id", "warehouse_id").agg(
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"))
    bins = storage_locations(inputs).select("product_id", "warehouse_id").distinct()
    unbinned = pairs.join(bins, ["product_id", "warehouse_id"], "left_anti")
    return unbinned.select(
        "product_id", "warehouse_id",
        F.col("warehouse_id").isin(list(BIN_WAREHOUSE_IDS)).alias("in_allowlist"),
        "qty_in_warehouse")


def _stock_per_product(inputs: Inputs) -> DataFrame:
    return quantity_on_hand(inputs).groupBy("product_id").agg(
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"),
        F.sum("gross_value").alias("gross_value"),
        F.sum("qty_available").alias("qty_available"),
    )


def stocked_not_shipped(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Products in stock with no hazardous pick in the trailing window: slow or dead stock."""
    shipped = shipping_details(inputs, as_of, months).select(F.col("item_number").alias("product_id"))
    return drop_members(_stock_per_product(inputs), shipped, "product_id").select(
        "product_id", "warehouses", "qty_in_warehouse", "gross_value")


def days_of_cover(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS, days: int = 90) -> DataFrame:
    """Days the available stock of each product lasts at its pick rate of the last ``days`` days."""
    as_of = resolve_as_of(as_of)
    since = ntz_literal(as_of - dt.timedelta(days=days))
    picked = (shipping_details(inputs, as_of, months)
              .where(F.col("started_at") >= since)
              .groupBy(F.col("item_number").alias("product_id"))
              .agg(F.sum("tran_qty").alias("picked")))
    stock = _stock_per_product(inputs).select("product_id", "qty_available")
    joined = stock.join(picked, "product_id", "left").withColumn(
        "picked_90d", F.coalesce(F.col("picked"), F.lit(0)).cast("bigint"))
    cover = F.when(
        (F.col("picked_90d") > 0) & F.col("qty_available").isNotNull(),
        F.col("qty_available").cast("double") * F.lit(float(days)) / F.col("picked_90d").cast("double"))
    return joined.select("product_id", "qty_available", "picked_90d", cover.alias("days_of_cover"))


def location_fanout_audit(inputs: Inputs) -> DataFrame:
    """Per product and warehouse of stock, how many location-table rows each stock row expands into."""
    stock = quantity_on_hand(inputs).groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("stock_rows"))
    profiles = product_hazard_profile(inputs["hazmat_classification"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("profiles"))
    bins = storage_locations(inputs).groupBy("product_id", "warehouse_id").agg(F.count(F.lit(1)).alias("bins"))
    out = (stock.join(profiles, "product_id", "left")
           .join(bins, ["product_id", "warehouse_id"], "left")
           .withColumn("profiles", F.coalesce("profiles", F.lit(0)).cast("bigint"))
           .withColumn("bins", F.coalesce("bins", F.lit(0)).cast("bigint")))
    return out.select("product_id", "warehouse_id", "stock_rows", "profiles", "bins",
                      (F.col("profiles") * F.greatest(F.lit(1).cast("bigint"), F.col("bins"))).alias(
                          "rows_per_stock_row"))


def stock_rows_dropped_audit(inputs: Inputs) -> DataFrame:
    """Hazardous inventory rows per first reason they miss the quantity table (or ``kept``)."""
    rows = keep_members(inputs["inventory_quantity"], inputs["hazmat_classification"],
                        "product_id")
    catalogued = (inputs["catalog_product"].select(F.col("stock_product_id").alias("product_id"))
                  .where(F.col("product_id").isNotNull()).distinct().withColumn("_catalogued", F.lit(True)))
    sites = inputs.lookup("warehouse_site").select("warehouse_id").distinct().withColumn("_site", F.lit(True))
    tagged = rows.join(catalogued, "product_id", "left").join(sites, "warehouse_id", "left")
    reason = (F.when(F.col("qty_in_warehouse").isNull() | (F.col("qty_in_warehouse") <= 0), "non_positive")
              .when(F.col("_catalogued").isNull(), "no_catalog")
              .when(F.col("_site").isNull(), "no_warehouse")
              .otherwise("kept"))
    return tagged.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty_in_warehouse").alias("qty_in_warehouse"))


def bin_hazard_mix(inputs: Inputs) -> DataFrame:
    """Per reported storage bin: products held and the distinct hazard classes stored together.

    The class set is bounded by the number of distinct hazard classes, so
    collecting it per bin is safe however many products a bin holds.
    """
    tags = product_attribute(inputs["hazmat_classification"], "hazard_class")
    bins = storage_locations(inputs).join(tags, "product_id", "left")
    mix = bins.groupBy("warehouse_id", "location_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.array_sort(F.collect_set("hazard_class")).alias("hazard_classes"))
    return mix.select("warehouse_id", "location_id", "products", "hazard_classes",
                      F.size("hazard_classes").alias("class_count"))


# Packing groups from most to least dangerous (great, medium, minor danger).
PACKING_GROUP_SEVERITY: tuple[str, ...] = ("I", "II", "III")


def stock_by_packing_group(inputs: Inputs) -> DataFrame:
    """Hazardous stock per warehouse and the product's most severe declared packing group.

    Declared groups are compared by danger, not as text: a product declared
    both ``II`` and ``I`` is in group ``I``. Values outside I/II/III (after
    trimming blanks, any case) do not count; a product with none is NULL.
    """
    normalized = F.upper(F.trim(F.col("packing_group")))
    rank = F.array_position(F.array(*[F.lit(g) for g in PACKING_GROUP_SEVERITY]), normalized)
    groups = (inputs["hazmat_classification"]
              .select("product_id", F.when(rank > 0, rank).alias("severity"))
              .groupBy("product_id").agg(F.min("severity").alias("severity")))
    label = F.element_at(F.array(*[F.lit(g) for g in PACKING_GROUP_SEVERITY]), F.col("severity").cast("int"))
    stock = quantity_on_hand(inputs).join(groups, "product_id", "left").withColumn(
        "packing_group", F.when(F.col("severity").isNotNull(), label))
    return stock.groupBy("warehouse_id", "packing_group").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("qty_in_warehouse").alias("qty_in_warehouse"),
        F.sum("gross_value").alias("gross_value"),
    )


def bin_stock_reconciliation(inputs: Inputs, warehouse_ids=BIN_WAREHOUSE_IDS) -> DataFrame:
    """Hazardous quantity in storage bins against the stock snapshot, per product and warehouse found on either side.

    Both sides are summed before they meet, so no row is repeated; a missing side counts as 0 in ``difference``.
    """
    def reported(table: str) -> DataFrame:
        rows = inputs[table].where(F.col("warehouse_id").isin(list(warehouse_ids)))
        return keep_members(rows, inputs["hazmat_classification"], "product_id")

    key = ["product_id", "warehouse_id"]
    binned = reported("stored_item").distinct().groupBy(*key).agg(
        F.countDistinct("location_id").alias("bins"), F.sum("stored_qty").alias("binned_qty"))
    stocked = reported("inventory_quantity").where("qty_in_warehouse > 0").groupBy(*key).agg(F.sum("qty_in_warehouse").alias("stock_qty"))
    zero = F.lit(0).cast("bigint")
    return binned.join(stocked, key, "full").select(
        *key, F.coalesce("bins", zero).alias("bins"), "binned_qty", "stock_qty",
        (F.coalesce("binned_qty", zero) - F.coalesce("stock_qty", zero)).alias("difference"))
