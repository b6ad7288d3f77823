"""Declared schemas of the twelve raw input tables.

Every job reads its inputs through these declarations, so a table whose
columns or types drift (for example a warehouse id stored as a number) is
rejected before any work starts instead of producing silently wrong joins.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HAZMAT_CLASSIFICATION = _struct(
    ("product_id", _L),
    ("sku", _S),
    ("class_id", _I),
    ("class_ref", _S),
    ("product_name", _S),
    ("supplier_id", _L),
    ("supplier_name", _S),
    ("haz_goods", _S),
    ("un_number", _S),
    ("battery_included", _S),
    ("hazard_class", _S),
    ("packing_group", _S),
    ("haz_weight", _MONEY),
    ("lithium_battery", _S),
    ("battery_composition", _S),
    ("cell_weight", _MONEY),
    ("battery_shipment", _S),
    ("declared_at", _TS),
)

INVENTORY_QUANTITY = _struct(
    ("product_id", _L),
    ("warehouse_id", _S),
    ("owner_id", _L),
    ("qty_in_warehouse", _L),
    ("qty_on_hand", _L),
    ("qty_on_hold", _L),
    ("qty_available", _L),
    ("qty_unprocessed_adjustments", _L),
    ("qty_unprocessed_cycle_count", _L),
)

TRAN_LOG = _struct(
    ("tran_log_id", _L),
    ("started_at", _TS),
    ("logged_at", _TS),
    ("tran_type", _S),
    ("warehouse_id", _S),
    ("location_id", _S),
    ("control_number", _S),
    ("item_number", _L),
    ("tran_qty", _L),
    ("employee_id", _I),
)

WAREHOUSE_ORDER = _struct(
    ("order_id", _L),
    ("order_number", _S),
    ("store_order_number", _S),
    ("type_id", _I),
    ("created_at", _TS),
)

STORED_ITEM = _struct(
    ("item_id", _L),
    ("product_id", _L),
    ("warehouse_id", _S),
    ("location_id", _S),
    ("stored_qty", _L),
)

SUPPLIER_PRICE = _struct(
    ("product_id", _L),
    ("supplier_id", _L),
    ("unit_wholesale", _MONEY),
    ("currency", _S),
)

CATALOG_PRODUCT = _struct(
    ("sku", _S),
    ("stock_product_id", _L),
    ("product_name", _S),
    ("country_id", _I),
    ("status_id", _I),
    ("bclg_id", _I),
    ("class_ids", T.ArrayType(_I, True)),
    ("discontinued_reason_id", _I),
    ("sell_reason_id", _I),
    ("updated_at", _TS),
)

SUPPLIER_PART = _struct(
    ("sku", _S),
    ("supplier_id", _L),
    ("is_active", _B),
    ("manufacturer_part_number", _S),
)

SUPPLIER_MASTER = _struct(
    ("supplier_id", _L),
    ("supplier_name", _S),
    ("owner_id", _L),
    ("drop_ship", _B),
    ("parent_supplier_id", _L),
    ("general_location", _S),
    ("country_id", _I),
)

WAREHOUSE_SITE = _struct(
    ("warehouse_id", _S),
    ("warehouse_name", _S),
    ("city", _S),
    ("region_code", _S),
)

BIN_LOCATION = _struct(
    ("warehouse_id", _S),
    ("location_id", _S),
    ("hu_indicator", _S),
    ("zone", _S),
)

CODE_LOOKUP = _struct(
    ("code_type", _S),
    ("code_id", _I),
    ("label", _S),
)

STOCK_CHANGE = _struct(
    ("change_id", _L),
    ("stock_id", _L),
    ("change_type", _S),
    ("changed_at", _TS),
    *[(f.name, f.dataType) for f in INVENTORY_QUANTITY.fields],
)

LOG_DELIVERY = _struct(
    ("tran_log_id", _L),
    ("batch_id", _L),
    ("arrived_at", _TS),
)

SAFETY_SHEET = _struct(
    ("sheet_id", _L),
    ("product_id", _L),
    ("language", _S),
    ("sheet_text", _S),
    ("revised_at", _TS),
)

# Input tables in the order they are reported by the ingest check.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "hazmat_classification": HAZMAT_CLASSIFICATION,
    "inventory_quantity": INVENTORY_QUANTITY,
    "tran_log": TRAN_LOG,
    "warehouse_order": WAREHOUSE_ORDER,
    "stored_item": STORED_ITEM,
    "supplier_price": SUPPLIER_PRICE,
    "catalog_product": CATALOG_PRODUCT,
    "supplier_part": SUPPLIER_PART,
    "supplier_master": SUPPLIER_MASTER,
    "warehouse_site": WAREHOUSE_SITE,
    "bin_location": BIN_LOCATION,
    "code_lookup": CODE_LOOKUP,
}

# All tables that can be read: the inputs of a refresh, and histories and texts that single reports use.
TABLE_SCHEMAS: dict[str, T.StructType] = INPUT_SCHEMAS | {
    "stock_change": STOCK_CHANGE,
    "log_delivery": LOG_DELIVERY,
    "safety_sheet": SAFETY_SHEET,
}

# Small lookup tables: their size does not grow with the business, so
# they may be broadcast once a row-count check has confirmed the bound. The
# bounds keep each broadcast table below a few tens of megabytes.
LOOKUP_TABLE_ROW_BOUND: dict[str, int] = {
    "warehouse_site": 10_000,
    "code_lookup": 100_000,
    "bin_location": 500_000,
    "supplier_master": 200_000,
}
