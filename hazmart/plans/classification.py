"""Hazard declarations: which products are hazardous, and their hazard profiles.

A product is hazardous when it has any row in ``hazmat_classification``,
whatever its ``haz_goods`` flag says. A profile collapses the many
declarations of a key into one value per hazard attribute, taking each
attribute's maximum independently (strings in code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.operators.relational import collapse_max

# The ten hazard attributes of a declaration, in report order.
HAZARD_ATTRIBUTES: tuple[str, ...] = (
    "haz_goods", "un_number", "battery_included", "hazard_class", "packing_group",
    "haz_weight", "lithium_battery", "battery_composition", "cell_weight", "battery_shipment",
)

PRODUCT_PROFILE_KEYS: tuple[str, ...] = ("product_id", "sku", "class_id", "class_ref", "product_name")
SUPPLIER_PROFILE_KEYS: tuple[str, ...] = ("product_id", "sku", "class_id", "class_ref", "supplier_id", "supplier_name")


def classified_products(classification: DataFrame) -> DataFrame:
    """Distinct product ids that have a hazard declaration."""
    return classification.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def classified_skus(classification: DataFrame) -> DataFrame:
    """Distinct SKUs that have a hazard declaration."""
    return classification.select("sku").where(F.col("sku").isNotNull()).distinct()


def product_hazard_profile(classification: DataFrame) -> DataFrame:
    """One profile per (product, SKU, class id, class ref, product name)."""
    return collapse_max(classification, PRODUCT_PROFILE_KEYS, HAZARD_ATTRIBUTES)


def supplier_hazard_profile(classification: DataFrame) -> DataFrame:
    """One profile per (product, SKU, class id, class ref, supplier id, supplier name)."""
    return collapse_max(classification, SUPPLIER_PROFILE_KEYS, HAZARD_ATTRIBUTES)


def product_attribute(classification: DataFrame, attribute: str) -> DataFrame:
    """Per product id, the maximum of one attribute over all its declarations."""
    return classification.groupBy("product_id").agg(F.max(attribute).alias(attribute))
