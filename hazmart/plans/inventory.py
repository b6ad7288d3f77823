"""Stock of hazardous products: quantities, values and storage bins.

``quantity_on_hand`` answers how much hazardous stock sits in each
warehouse, who owns it and what it is worth. ``inventory_by_location`` adds
each product's hazard profile and repeats every stock row once per storage
bin of the product in that warehouse, for the location dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazmart.functions.scalars import BIN_WAREHOUSE_IDS
from hazmart.operators.relational import keep_members
from hazmart.plans.classification import HAZARD_ATTRIBUTES, product_hazard_profile
from hazmart.sources.tables import Inputs

QUANTITIES: tuple[str, ...] = (
    "qty_in_warehouse", "qty_on_hand", "qty_on_hold", "qty_available",
    "qty_unprocessed_adjustments", "qty_unprocessed_cycle_count",
)

STOCK_KEY: tuple[str, ...] = (
    "product_id", "sku", "warehouse_id", "warehouse_name", "unit_wholesale", "owner_supplier_id", "supplier_name",
)

QUANTITY_ON_HAND_COLUMNS: tuple[str, ...] = (
    "product_id", "sku", "warehouse_id", "warehouse_name", "unit_wholesale", "gross_value",
    "owner_supplier_id", "supplier_name", *QUANTITIES, "qty_actual", "qty_actual_less_cycle",
    "available_value", "total_value", "total_value_less_cycle",
)

INVENTORY_BY_LOCATION_COLUMNS: tuple[str, ...] = (
    *QUANTITY_ON_HAND_COLUMNS, "class_ref", "product_name", "haz_goods", "class_id",
    *[a for a in HAZARD_ATTRIBUTES if a != "haz_goods"], "location_id",
)

_VALUE = T.DecimalType(38, 2)


def storage_locations(inputs: Inputs, warehouse_ids: Sequence[str] = BIN_WAREHOUSE_IDS) -> DataFrame:
    """Distinct (warehouse, product, bin) holding a hazardous product in a reported warehouse."""
    items = (inputs["stored_item"]
             .where(F.col("warehouse_id").isin(list(warehouse_ids)) & F.col("product_id").isNotNull())
             .select("warehouse_id", "product_id", "location_id"))
    return keep_members(items, inputs["hazmat_classification"], "product_id").distinct()


def priced_stock(inputs: Inputs) -> DataFrame:
    """Positive stock of hazardous products with SKU, warehouse name, owner and price.

    Inventory rows are first summed per (product, warehouse, owner): every
    later join is keyed by those columns, so summing before the joins gives
    the same totals while the joins and shuffles see far fewer rows.
    """
    stock = inputs["inventory_quantity"].where(F.col("qty_in_warehouse") > 0)
    stock = keep_members(stock, inputs["hazmat_classification"], "product_id")
    stock = stock.groupBy("product_id", "warehouse_id", "owner_id").agg(*[F.sum(q).alias(q) for q in QUANTITIES])
    return with_owner_and_price(stock, inputs).select(
        "product_id", "sku", "warehouse_id", "warehouse_name", "owner_id", "owner_supplier_id",
        "supplier_name", "unit_wholesale", *QUANTITIES)


def with_owner_and_price(stock: DataFrame, inputs: Inputs) -> DataFrame:
    """``stock`` with the SKU, warehouse name, owning supplier and price of each row; unknown SKUs and warehouses drop out."""
    owners = (inputs.lookup("supplier_master")
              .where(F.col("owner_id").isNotNull())
              .select("owner_id", F.col("supplier_id").alias("owner_supplier_id"), "supplier_name"))
    skus = (inputs["catalog_product"]
            .where(F.col("stock_product_id").isNotNull())
            .select(F.col("stock_product_id").alias("product_id"), "sku"))
    sites = inputs.lookup("warehouse_site").select("warehouse_id", "warehouse_name")
    prices = inputs["supplier_price"].select(
        "product_id", F.col("supplier_id").alias("owner_supplier_id"), "unit_wholesale")

    return (stock
            .join(sites, "warehouse_id", "inner")
            .join(owners, "owner_id", "left")
            .join(skus, "product_id", "inner")
            .join(prices, ["product_id", "owner_supplier_id"], "left"))


def stock_rollup(inputs: Inputs) -> DataFrame:
    """The six quantity sums and the two net quantities per seven-column stock key.

    Nets are differences of sums, so an all-NULL adjustment sum makes them NULL.
    """
    return with_nets(priced_stock(inputs).groupBy(*STOCK_KEY).agg(*[F.sum(q).alias(q) for q in QUANTITIES]))


def with_nets(sums: DataFrame) -> DataFrame:
    """The stock key, its six quantity sums, and the quantities net of adjustments and cycle counts."""
    actual = F.col("qty_in_warehouse") - F.col("qty_unprocessed_adjustments")
    return sums.select(*STOCK_KEY, *QUANTITIES, actual.alias("qty_actual"),
                       (actual - F.col("qty_unprocessed_cycle_count")).alias("qty_actual_less_cycle"))


def stocked_product_attributes(location_rows: DataFrame) -> DataFrame:
    """Distinct product and hazard attributes of products in stock now (from the location table)."""
    return location_rows.select(
        "product_id", "sku", "class_ref", "product_name", "class_id", "haz_goods", "un_number",
        "battery_included", "hazard_class", "packing_group", "haz_weight", "lithium_battery").distinct()


def quantity_on_hand(inputs: Inputs) -> DataFrame:
    """Quantity and wholesale value per product, SKU, warehouse, price and owning supplier."""
    return with_values(stock_rollup(inputs))


def with_values(sums: DataFrame) -> DataFrame:
    """The published quantity table from its sums and nets: wholesale values added."""
    actual = F.col("qty_actual")
    actual_less_cycle = F.col("qty_actual_less_cycle")

    def value(qty):
        # decimal(12,2) x bigint is exact as decimal(33,2); widened for reporting.
        return (F.col("unit_wholesale") * qty).cast(_VALUE)

    return sums.select(
        "product_id", "sku", "warehouse_id", "warehouse_name", "unit_wholesale",
        value(F.col("qty_in_warehouse")).alias("gross_value"),
        "owner_supplier_id", "supplier_name", *QUANTITIES, "qty_actual", "qty_actual_less_cycle",
        value(F.col("qty_available")).alias("available_value"),
        value(actual).alias("total_value"),
        value(actual_less_cycle).alias("total_value_less_cycle"),
    )


def inventory_by_location(quantity: DataFrame, classification: DataFrame, locations: DataFrame) -> DataFrame:
    """Stock rows with their product's hazard profiles, repeated once per storage bin.

    Each stock row appears (profiles of the product) x max(1, bins) times
    with its quantities unsplit; take totals from ``quantity_on_hand``.
    """
    profiles = product_hazard_profile(classification).drop("sku")
    bins = locations.select("product_id", "warehouse_id", "location_id")
    return (quantity
            .join(profiles, "product_id", "inner")
            .join(bins, ["product_id", "warehouse_id"], "left")
            .select(*INVENTORY_BY_LOCATION_COLUMNS))
