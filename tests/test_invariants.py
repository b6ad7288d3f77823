"""Laws that tie the reports together, checked on the real tables and the odd copy."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazmart import jobs
from hazmart.plans.inventory import QUANTITY_ON_HAND_COLUMNS

AS_OF = dt.date(2025, 6, 15)


@pytest.fixture(params=["sf001", "odd"])
def location(request):
    return request.getfixturevalue(request.param)


def test_location_rows_carry_exactly_the_quantity_rows(spark, location):
    quantity = {tuple(r) for r in jobs.quantity_on_hand(spark, location).collect()}
    located = {tuple(r) for r in jobs.inventory_by_location(spark, location)
               .select(*QUANTITY_ON_HAND_COLUMNS).distinct().collect()}
    assert located == quantity


def test_location_fan_out_law(spark, location):
    rows = Counter((r["product_id"], r["warehouse_id"]) for r in jobs.inventory_by_location(spark, location)
                   .select("product_id", "warehouse_id").collect())
    audit = jobs.location_fanout_audit(spark, location).collect()
    assert {(r["product_id"], r["warehouse_id"]): r["stock_rows"] * r["rows_per_stock_row"] for r in audit} == rows


def test_unbinned_pairs_are_the_location_rows_without_a_bin(spark, location):
    unbinned = {(r["product_id"], r["warehouse_id"]) for r in jobs.unbinned_hazmat_stock(spark, location).collect()}
    null_bins = {(r["product_id"], r["warehouse_id"]) for r in jobs.inventory_by_location(spark, location)
                 .where(F.col("location_id").isNull()).select("product_id", "warehouse_id").collect()}
    assert unbinned == null_bins


def test_order_totals_add_up_to_the_shipped_quantity(spark, location):
    shipped = jobs.shipping_details(spark, location, as_of=AS_OF).agg(F.sum("tran_qty")).first()[0]
    totals = jobs.order_totals(spark, location, as_of=AS_OF).agg(F.sum("total_hazmat_qty")).first()[0]
    assert shipped == totals


def test_report_keeps_every_shipping_row_and_unstocked_items_have_no_attributes(spark, location):
    shipping = jobs.shipping_details(spark, location, as_of=AS_OF)
    report = jobs.shipment_report(spark, location, as_of=AS_OF)
    assert report.count() >= shipping.count()
    assert report.select(*shipping.columns).distinct().count() == shipping.count()
    unstocked = {r["item_number"] for r in report.where(F.col("product_id").isNull()).select("item_number").collect()}
    assert unstocked == {r["item_number"] for r in jobs.shipped_not_stocked(spark, location, as_of=AS_OF).collect()}


def test_class_breakdown_adds_up_to_the_warehouse_totals(spark, location):
    by_class = Counter()
    for r in jobs.stock_by_hazard_class(spark, location).collect():
        by_class[r["warehouse_id"]] += r["qty_in_warehouse"] or 0
    by_warehouse = Counter()
    for r in jobs.stock_by_warehouse(spark, location).collect():
        by_warehouse[r["warehouse_id"]] += r["qty_in_warehouse"] or 0
    assert by_class == by_warehouse


def test_dropped_rows_audit_accounts_for_every_hazardous_inventory_row(spark, location):
    audit = {r["reason"]: r["rows"] for r in jobs.stock_rows_dropped_audit(spark, location).collect()}
    inventory = spark.read.parquet(f"{location}/inventory_quantity.parquet")
    declared = spark.read.parquet(f"{location}/hazmat_classification.parquet").select("product_id")
    assert sum(audit.values()) == inventory.join(declared.distinct(), "product_id", "left_semi").count()
