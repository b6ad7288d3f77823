"""Physical plans of the reporting tables: pushed-down filters, no cartesian products, no Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from hazmart.plans.catalog import product_catalog, supplier_details
from hazmart.plans.inventory import inventory_by_location, quantity_on_hand, storage_locations
from hazmart.plans.shipping import shipment_report, shipping_details
from hazmart.sources.tables import Inputs

AS_OF = dt.date(2025, 6, 15)

MARTS = ["quantity_on_hand", "inventory_by_location", "shipping_details", "shipment_report", "supplier_details"]


def formatted(df) -> str:
    """The text ``explain("formatted")`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _build(spark, name, location):
    """The rows of a reporting table as one plan, before they are published."""
    inputs = Inputs(spark, location)
    located = inventory_by_location(quantity_on_hand(inputs), inputs["hazmat_classification"], storage_locations(inputs))
    shipped = shipping_details(inputs, AS_OF)
    return {
        "quantity_on_hand": quantity_on_hand(inputs), "inventory_by_location": located, "shipping_details": shipped,
        "shipment_report": shipment_report(shipped, located),
        "supplier_details": supplier_details(product_catalog(inputs), inputs["hazmat_classification"]),
    }[name]


@pytest.mark.parametrize("name", MARTS)
def test_marts_have_no_cartesian_product_or_python(spark, sf001, name):
    text = formatted(_build(spark, name, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_pick_filters_reach_the_log_scan(spark, sf001):
    text = formatted(shipping_details(Inputs(spark, sf001), AS_OF))
    scan = [block for block in text.split("\n\n") if "tran_log.parquet" in block][0]
    assert "PushedFilters" in scan and "EqualTo(tran_type,301)" in scan
    assert "GreaterThanOrEqual(started_at" in scan and "LessThanOrEqual(started_at" in scan
    assert "ReadSchema: struct<tran_log_id:bigint,started_at:timestamp_ntz,tran_type:string" in scan
    assert "logged_at" not in scan.split("ReadSchema")[1]


def test_positive_stock_filter_reaches_the_inventory_scan(spark, sf001):
    text = formatted(quantity_on_hand(Inputs(spark, sf001)))
    scan = [block for block in text.split("\n\n") if "inventory_quantity.parquet" in block][0]
    assert "GreaterThan(qty_in_warehouse,0)" in scan
