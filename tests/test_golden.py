"""Hand-computed cases for the rules every reporting table must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import PRODUCT, SKU, declaration, make_inputs, money, stock_world, ts
from rowhelpers import rows_of
from hazmart.functions.scalars import parse_int64
from hazmart.plans import catalog, classification, inventory, shipping
from hazmart.sources.schemas import INPUT_SCHEMAS
from hazmart.sources.tables import Inputs, SchemaMismatchError

G1_STOCK = [(10, 9, 1, 8, None, 1), (5, 5, 0, 4, 1, 2), (0, 7, 7, 7, 7, 7), (-3, 1, 1, 1, 1, 1)]


def qoh(spark, **tables):
    return rows_of(inventory.quantity_on_hand(make_inputs(spark, **tables)))


def test_positive_rows_summed_and_nets_are_differences_of_sums(spark):
    [row] = qoh(spark, **stock_world(G1_STOCK))
    assert (row["qty_in_warehouse"], row["qty_on_hand"], row["qty_on_hold"], row["qty_available"],
            row["qty_unprocessed_adjustments"], row["qty_unprocessed_cycle_count"]) == (15, 14, 1, 12, 1, 3)
    assert (row["qty_actual"], row["qty_actual_less_cycle"]) == (14, 11)
    assert (row["gross_value"], row["available_value"], row["total_value"], row["total_value_less_cycle"]) == (
        money(37.5), money(30), money(35), money(27.5))


def test_all_null_adjustments_make_nets_null(spark):
    [row] = qoh(spark, **stock_world(G1_STOCK[:1]))
    assert (row["gross_value"], row["available_value"]) == (money(25), money(20))
    assert row["qty_actual"] is None and row["total_value"] is None and row["total_value_less_cycle"] is None


def test_two_prices_give_two_rows_and_a_repeated_price_doubles(spark):
    rows = qoh(spark, **stock_world(G1_STOCK, prices=(2.50, 3.00)))
    assert sorted((r["qty_in_warehouse"], r["gross_value"]) for r in rows) == [(15, money(37.5)), (15, money(45))]
    [row] = qoh(spark, **stock_world(G1_STOCK, prices=(2.50, 2.50)))
    assert (row["qty_in_warehouse"], row["gross_value"]) == (30, money(75))


def test_unknown_owner_keeps_stock_and_unknown_warehouse_drops_it(spark):
    [row] = qoh(spark, **stock_world(G1_STOCK, owner_id=12345))
    assert row["qty_in_warehouse"] == 15
    assert row["owner_supplier_id"] is None and row["unit_wholesale"] is None and row["gross_value"] is None
    assert qoh(spark, **stock_world(G1_STOCK, warehouse_id="99")) == []


def test_hazardous_means_declared_whatever_the_flag(spark):
    world = stock_world([(4, 4, 0, 4, 0, 0)], hazmat_classification=[declaration(haz_goods="No")])
    assert len(qoh(spark, **world)) == 1
    world["hazmat_classification"] = [declaration(product_id=8)]
    assert qoh(spark, **world) == []


def test_profile_attributes_reduce_independently_in_code_point_order(spark):
    decls = [declaration(hazard_class="9", packing_group="I"), declaration(hazard_class="10", packing_group="III"),
             declaration(hazard_class=None, packing_group=None)]
    [profile] = rows_of(classification.product_hazard_profile(make_inputs(spark, hazmat_classification=decls)[
        "hazmat_classification"]))
    assert (profile["hazard_class"], profile["packing_group"]) == ("9", "III")


def _location_rows(spark, world):
    inputs = make_inputs(spark, **world)
    return rows_of(inventory.inventory_by_location(
        inventory.quantity_on_hand(inputs), inputs["hazmat_classification"], inventory.storage_locations(inputs)))


def test_bins_repeat_stock_rows_and_unlisted_warehouses_keep_a_null_bin(spark):
    stock = [{"product_id": PRODUCT, "warehouse_id": w, "owner_id": 900, "qty_in_warehouse": 5} for w in ("01", "02")]
    bins = [{"item_id": 1, "product_id": PRODUCT, "warehouse_id": w, "location_id": b, "stored_qty": 1}
            for w in ("01", "02") for b in ("A", "B")]
    world = stock_world([], inventory_quantity=stock, stored_item=bins)
    rows = _location_rows(spark, world)
    assert sorted((r["warehouse_id"], r["location_id"] or "-", r["qty_in_warehouse"]) for r in rows) == [
        ("01", "-", 5), ("02", "A", 5), ("02", "B", 5)]


def test_warehouse_ids_are_exact_strings(spark):
    stock = [{"product_id": PRODUCT, "warehouse_id": "2", "owner_id": 900, "qty_in_warehouse": 5}]
    bins = [{"item_id": 1, "product_id": PRODUCT, "warehouse_id": "02", "location_id": "A", "stored_qty": 1}]
    sites = [{"warehouse_id": "2", "warehouse_name": "Odd", "city": "X", "region_code": "R"}]
    rows = _location_rows(spark, stock_world([], inventory_quantity=stock, stored_item=bins, warehouse_site=sites))
    assert [(r["warehouse_id"], r["location_id"]) for r in rows] == [("2", None)]


def _pick(tid, started, qty=2, item=PRODUCT, order="O-1", location="L1", warehouse="02"):
    return {"tran_log_id": tid, "started_at": ts(started), "logged_at": ts(started) + dt.timedelta(hours=1),
            "tran_type": "301", "warehouse_id": warehouse, "location_id": location, "control_number": order,
            "item_number": item, "tran_qty": qty, "employee_id": 1}


def _ship_world(picks, bins=None, orders=None, sites=None, **extra):
    world = stock_world([(5, 5, 0, 5, 0, 0)], tran_log=picks,
                        bin_location=bins or [{"warehouse_id": "02", "location_id": "L1", "hu_indicator": "H",
                                               "zone": "Z"}],
                        warehouse_order=orders or [{"order_id": 1, "order_number": "O-1", "store_order_number": "007",
                                                    "type_id": 38, "created_at": ts("2024-01-01 00:00:00")}])
    if sites is not None:
        world["warehouse_site"] = sites
    world.update(extra)
    return world


def test_window_bounds_are_inclusive_midnights_with_clamped_months(spark):
    picks = [_pick(1, "2022-02-27 23:59:59"), _pick(2, "2022-02-28 00:00:00"), _pick(3, "2024-02-29 00:00:00"),
             _pick(4, "2024-02-29 10:00:00")]
    rows = rows_of(shipping.shipping_details(make_inputs(spark, **_ship_world(picks)), dt.date(2024, 2, 29)))
    assert sorted(r["tran_log_id"] for r in rows) == [2, 3]


def test_duplicate_bins_collapse_and_shared_order_numbers_fan_out(spark):
    bins = [{"warehouse_id": "02", "location_id": "L1", "hu_indicator": "H", "zone": "Z"}] * 2
    rows = rows_of(shipping.shipping_details(make_inputs(spark, **_ship_world([_pick(1, "2024-01-10 08:00:00")],
                                                                              bins=bins)), dt.date(2024, 6, 1)))
    assert len(rows) == 1
    orders = [{"order_id": i, "order_number": "O-1", "type_id": 38, "created_at": ts("2024-01-01 00:00:00")}
              for i in (1, 2)]
    rows = rows_of(shipping.shipping_details(make_inputs(spark, **_ship_world([_pick(1, "2024-01-10 08:00:00")],
                                                                              orders=orders)), dt.date(2024, 6, 1)))
    assert sorted(r["order_id"] for r in rows) == [1, 2]


def test_warehouse_label_is_null_when_city_is_null(spark):
    sites = [{"warehouse_id": "02", "warehouse_name": "South", "city": None, "region_code": "R1"}]
    [row] = rows_of(shipping.shipping_details(make_inputs(spark, **_ship_world([_pick(1, "2024-01-10 08:00:00")],
                                                                               sites=sites)), dt.date(2024, 6, 1)))
    assert row["warehouse_label"] is None
    [row] = rows_of(shipping.shipping_details(make_inputs(spark, **_ship_world([_pick(1, "2024-01-10 08:00:00")])),
                                              dt.date(2024, 6, 1)))
    assert row["warehouse_label"] == "02 - Shelbyville" and row["month_name"] == "January 2024"


def _report(spark, world, as_of=dt.date(2024, 6, 1)):
    inputs = make_inputs(spark, **world)
    locations = inventory.inventory_by_location(
        inventory.quantity_on_hand(inputs), inputs["hazmat_classification"], inventory.storage_locations(inputs))
    return rows_of(shipping.shipment_report(shipping.shipping_details(inputs, as_of), locations))


def test_order_total_comes_before_attribute_fan_out(spark):
    picks = [_pick(1, "2024-01-10 08:00:00", qty=2), _pick(2, "2024-01-11 08:00:00", qty=3),
             _pick(3, "2024-01-12 08:00:00", qty=4, item=99)]
    decls = [declaration(class_id=1, class_ref="CL-1"), declaration(class_id=2, class_ref="CL-2")]
    rows = _report(spark, _ship_world(picks, hazmat_classification=decls))
    assert len(rows) == 4  # two shipping rows, each paired with two attribute rows
    assert {r["total_hazmat_qty"] for r in rows} == {5}
    assert {r["store_order_number_int"] for r in rows} == {7}


def test_shipped_product_without_stock_keeps_null_attributes(spark):
    world = _ship_world([_pick(1, "2024-01-10 08:00:00")])
    world["inventory_quantity"] = []
    [row] = _report(spark, world)
    assert row["product_id"] is None and row["hazard_class"] is None and row["total_hazmat_qty"] == 2


def test_store_order_numbers_parse_only_plain_integers(spark):
    values = ["007", "-7", " +12 ", "A12", "1.5", "", "9223372036854775808", "12.0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int64(F.col("v"))).collect()]
    assert got == [7, -7, 12, None, None, None, None, None, None]


def _catalog_world(status_label="Live Product", with_link=True):
    codes = [("class", 1, "CL-1"), ("class", 2, "CL-2"), ("product_status", 1, status_label),
             ("sell_reason", 3, "Seasonal"), ("discontinued_reason", 4, "Recalled")]
    return {
        "catalog_product": [{"sku": SKU, "stock_product_id": PRODUCT, "status_id": 1, "class_ids": [1, 2],
                             "sell_reason_id": None, "discontinued_reason_id": 4,
                             "updated_at": ts("2024-01-01 00:00:00")}],
        "code_lookup": [{"code_type": t, "code_id": i, "label": lab} for t, i, lab in codes],
        "supplier_part": [{"sku": SKU, "supplier_id": 500, "is_active": False}] if with_link else [],
        "supplier_master": [{"supplier_id": 500, "supplier_name": "Acme", "country_id": 1}],
        "hazmat_classification": [declaration(class_id=1, class_ref="CL-1"), declaration(class_id=2, class_ref="CL-2")],
    }


def _supplier_rows(spark, world):
    inputs = make_inputs(spark, **world)
    return rows_of(catalog.supplier_details(catalog.product_catalog(inputs), inputs["hazmat_classification"]))


def test_supplier_details_cross_catalog_and_profile_classes(spark):
    rows = _supplier_rows(spark, _catalog_world())
    assert len(rows) == 4
    assert {r["status_reason"] for r in rows} == {"Recalled"}
    assert _supplier_rows(spark, _catalog_world(status_label="live product")) == []
    assert _supplier_rows(spark, _catalog_world(with_link=False)) == []


def test_sell_reason_wins_over_discontinued_reason(spark):
    world = _catalog_world()
    world["catalog_product"][0]["sell_reason_id"] = 3
    rows = rows_of(catalog.product_catalog(make_inputs(spark, **world)))
    assert {r["status_reason"] for r in rows} == {"Seasonal"}


def test_numeric_warehouse_id_is_rejected_naming_the_table(spark):
    bad = spark.createDataFrame([(1, 2)], "warehouse_id int, location_id int")
    with pytest.raises(SchemaMismatchError, match="bin_location"):
        Inputs(spark, None, {"bin_location": bad})


def test_every_declared_table_reads_from_files(spark, sf001):
    inputs = Inputs(spark, sf001)
    for table, schema in INPUT_SCHEMAS.items():
        assert [f.name for f in inputs[table].schema.fields] == schema.fieldNames()
