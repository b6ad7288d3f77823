"""The denormalized product catalog and the supplier hazard table.

``product_catalog`` pairs every catalog product with each of its classes,
its status, status reason, country and every supplier link with supplier
master fields. ``supplier_details`` keeps live products and attaches the
hazard profile each supplier declared for that SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import LIVE_STATUS
from hazmart.plans.classification import HAZARD_ATTRIBUTES, supplier_hazard_profile
from hazmart.sources.tables import Inputs

CATALOG_COLUMNS: tuple[str, ...] = (
    "sku", "product_name", "country_id", "country_name", "status_name", "status_reason",
    "supplier_id", "supplier_name", "is_active", "drop_ship", "master_supplier_id", "parent_supplier_id",
    "class_ref", "class_id", "bclg_id", "general_location",
)
PROFILE_COLUMNS: tuple[str, ...] = (
    "product_id", "profile_sku", "profile_class_id", "profile_class_ref", "profile_supplier_id",
    "profile_supplier_name", *HAZARD_ATTRIBUTES,
)
SUPPLIER_DETAILS_COLUMNS: tuple[str, ...] = (*CATALOG_COLUMNS, *PROFILE_COLUMNS)


def code_list(inputs: Inputs, code_type: str, id_name: str, label_name: str) -> DataFrame:
    """One code list of ``code_lookup`` as (id, label), broadcast-ready."""
    return (inputs.lookup("code_lookup")
            .where(F.col("code_type") == code_type)
            .select(F.col("code_id").alias(id_name), F.col("label").alias(label_name)))


def product_catalog(inputs: Inputs) -> DataFrame:
    """Distinct product x class x supplier rows with status, status reason and country."""
    products = inputs["catalog_product"].select(
        "sku", "product_name", "country_id", "status_id", "bclg_id",
        "discontinued_reason_id", "sell_reason_id", F.explode("class_ids").alias("class_id"))
    classes = code_list(inputs, "class", "class_id", "class_ref")
    statuses = code_list(inputs, "product_status", "status_id", "status_name")
    sell = code_list(inputs, "sell_reason", "sell_reason_id", "sell_reason")
    discontinued = code_list(inputs, "discontinued_reason", "discontinued_reason_id", "discontinued_reason")
    countries = code_list(inputs, "country", "country_id", "country_name")
    links = inputs["supplier_part"].select("sku", "supplier_id", "is_active")
    masters = inputs.lookup("supplier_master").select(
        "supplier_id", "supplier_name", "drop_ship", F.col("supplier_id").alias("master_supplier_id"),
        "parent_supplier_id", "general_location")
    rows = (products
            .join(classes, "class_id", "inner")
            .join(statuses, "status_id", "inner")
            .join(sell, "sell_reason_id", "left")
            .join(discontinued, "discontinued_reason_id", "left")
            .join(countries, "country_id", "left")
            .join(links, "sku", "left")
            .join(masters, "supplier_id", "left"))
    return (rows
            .withColumn("status_reason", F.coalesce(F.col("sell_reason"), F.col("discontinued_reason")))
            .select(*CATALOG_COLUMNS)
            .distinct())


def supplier_details(catalog: DataFrame, classification: DataFrame, status_name: str = LIVE_STATUS) -> DataFrame:
    """Live catalog rows joined to each supplier's hazard profile of the same SKU.

    The join is on SKU and supplier, not class, so catalog classes pair with
    every profile class of that supplier; rows without a supplier drop out.
    """
    live = catalog.where(F.col("status_name") == status_name)
    profiles = supplier_hazard_profile(classification).select(
        "product_id",
        F.col("sku").alias("profile_sku"),
        F.col("class_id").alias("profile_class_id"),
        F.col("class_ref").alias("profile_class_ref"),
        F.col("supplier_id").alias("profile_supplier_id"),
        F.col("supplier_name").alias("profile_supplier_name"),
        *HAZARD_ATTRIBUTES)
    joined = live.join(
        profiles,
        (live["sku"] == profiles["profile_sku"]) & (live["supplier_id"] == profiles["profile_supplier_id"]),
        "inner")
    return joined.select(*[live[c] for c in CATALOG_COLUMNS], *PROFILE_COLUMNS)
