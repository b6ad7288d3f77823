"""Breakdowns of the catalog and of live hazardous SKUs per supplier and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import LIVE_STATUS
from hazmart.operators.relational import keep_members
from hazmart.plans.catalog import product_catalog, supplier_details
from hazmart.plans.classification import supplier_hazard_profile
from hazmart.plans.hierarchy import supplier_parent_rollup
from hazmart.sources.tables import Inputs


def _supplier_details(inputs: Inputs) -> DataFrame:
    return supplier_details(product_catalog(inputs), inputs["hazmat_classification"])


def supplier_hazmat_portfolio(inputs: Inputs) -> DataFrame:
    """Per supplier: live hazardous SKUs, active SKUs, distinct hazard classes and UN numbers."""
    return _supplier_details(inputs).groupBy("supplier_id", "supplier_name").agg(
        F.countDistinct("sku").alias("skus"),
        F.countDistinct(F.when(F.col("is_active"), F.col("sku"))).alias("active_skus"),
        F.countDistinct("hazard_class").alias("hazard_classes"),
        F.countDistinct("un_number").alias("un_numbers"),
    )


def supplier_group_portfolio(inputs: Inputs) -> DataFrame:
    """Live hazardous SKUs rolled up to each supplier group's top parent."""
    tops = supplier_parent_rollup(inputs["supplier_master"]).select("supplier_id", "top_supplier_id")
    rows = (_supplier_details(inputs).where(F.col("supplier_id").isNotNull())
            .join(tops, "supplier_id", "left")
            .withColumn("top_supplier_id", F.coalesce("top_supplier_id", "supplier_id")))
    return rows.groupBy("top_supplier_id").agg(
        F.countDistinct("supplier_id").alias("suppliers"),
        F.countDistinct("sku").alias("skus"),
        F.countDistinct("hazard_class").alias("hazard_classes"),
    )


def status_reason_breakdown(inputs: Inputs) -> DataFrame:
    """Hazardous SKUs per catalog status and status reason (statuses compared exactly)."""
    rows = keep_members(product_catalog(inputs), inputs["hazmat_classification"], "sku")
    return rows.groupBy("status_name", "status_reason").agg(
        F.countDistinct("sku").alias("skus"), F.countDistinct("supplier_id").alias("suppliers"))


def live_hazmat_by_country(inputs: Inputs) -> DataFrame:
    """Per product country: live hazardous SKUs, their suppliers and lithium-battery SKUs."""
    return _supplier_details(inputs).groupBy("country_id", "country_name").agg(
        F.countDistinct("sku").alias("skus"),
        F.countDistinct("supplier_id").alias("suppliers"),
        F.countDistinct(F.when(F.col("lithium_battery") == "Yes", F.col("sku"))).alias("battery_skus"),
    )


def live_skus_without_profile(inputs: Inputs, status_name: str = LIVE_STATUS) -> DataFrame:
    """Live hazardous (SKU, supplier) pairs with no declaration from that supplier.

    These are the pairs the supplier table drops; a SKU with no supplier link
    appears with a NULL supplier.
    """
    classification = inputs["hazmat_classification"]
    live = keep_members(product_catalog(inputs).where(F.col("status_name") == status_name), classification, "sku")
    pairs = live.select("sku", "supplier_id", "supplier_name").distinct()
    declared = supplier_hazard_profile(classification).select("sku", "supplier_id").distinct()
    return pairs.join(declared, ["sku", "supplier_id"], "left_anti").select("sku", "supplier_id", "supplier_name")


def supplier_declaration_coverage(inputs: Inputs, status_name: str = LIVE_STATUS) -> DataFrame:
    """Per supplier, how many of its live hazardous SKUs it has declared. SKUs without a supplier link form a group of their own."""
    classification = inputs["hazmat_classification"]
    live = keep_members(product_catalog(inputs).where(F.col("status_name") == status_name), classification, "sku")
    pairs = live.groupBy("sku", "supplier_id").agg(F.max("supplier_name").alias("supplier_name"))
    declared = classification.select("sku", "supplier_id", F.lit(1).alias("_declared")).distinct()
    counted = pairs.join(declared, ["sku", "supplier_id"], "left").groupBy("supplier_id").agg(
        F.max("supplier_name").alias("supplier_name"), F.count("*").alias("live_skus"), F.count("_declared").alias("declared_skus"))
    return counted.withColumn("coverage", F.col("declared_skus") / F.col("live_skus"))
