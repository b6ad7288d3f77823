"""Small hand-built input tables for golden cases.

Every table not given is empty (with its declared schema). Rows are dicts;
missing columns are NULL. Names, ids and quantities are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hazmart.sources.schemas import TABLE_SCHEMAS
from hazmart.sources.tables import Inputs


def frame(spark, table: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def make_inputs(spark, **tables: list[dict]) -> Inputs:
    return Inputs(spark, None, {t: frame(spark, t, tables.get(t, [])) for t in TABLE_SCHEMAS})


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# A minimal consistent world: one hazardous product (7) with its SKU, one
# warehouse site, one owner supplier with a price.
PRODUCT = 7
SKU = "SKU-7"


def declaration(**overrides) -> dict:
    row = {"product_id": PRODUCT, "sku": SKU, "class_id": 1, "class_ref": "CL-1", "product_name": "Cell pack",
           "supplier_id": 500, "supplier_name": "Acme", "hazard_class": "9", "un_number": "UN3480",
           "declared_at": ts("2024-01-01 00:00:00")}
    row.update(overrides)
    return row


def stock_world(stock_rows: list[tuple], prices=(2.50,), owner_id=900, warehouse_id="02", **extra):
    """Tables for quantity cases: stock tuples are the six quantities in declared order."""
    names = ["qty_in_warehouse", "qty_on_hand", "qty_on_hold", "qty_available",
             "qty_unprocessed_adjustments", "qty_unprocessed_cycle_count"]
    inventory = [{"product_id": PRODUCT, "warehouse_id": warehouse_id, "owner_id": owner_id, **dict(zip(names, q))}
                 for q in stock_rows]
    tables = {
        "inventory_quantity": inventory,
        "hazmat_classification": [declaration()],
        "catalog_product": [{"sku": SKU, "stock_product_id": PRODUCT, "status_id": 1, "class_ids": [1],
                             "updated_at": ts("2024-01-01 00:00:00")}],
        "warehouse_site": [{"warehouse_id": "01", "warehouse_name": "North", "city": "Springfield",
                            "region_code": "R1"},
                           {"warehouse_id": "02", "warehouse_name": "South", "city": "Shelbyville",
                            "region_code": "R1"}],
        "supplier_master": [{"supplier_id": 500, "supplier_name": "Acme", "owner_id": 900, "country_id": 1}],
        "supplier_price": [{"product_id": PRODUCT, "supplier_id": 500, "unit_wholesale": money(p), "currency": "USD"}
                           for p in prices],
    }
    tables.update(extra)
    return tables
