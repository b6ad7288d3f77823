"""Refresh and restart of the five reporting tables, and the incremental shipping table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import declaration, make_inputs, stock_world, ts
from compare import spark_rows
from hazmart.plans import incremental, refresh
from hazmart.plans.shipping import shipping_details
from hazmart.sources.publish import publish, read_published
from hazmart.sources.tables import Inputs

AS_OF = dt.date(2025, 6, 15)


class Stop(Exception):
    pass


def _tables(spark, target):
    return {m: spark_rows(refresh.read_mart(spark, target, m)) for m in refresh.MARTS}


def test_refresh_publishes_five_tables_and_counts_them(spark, sf001, scratch):
    target = os.path.join(scratch, "marts")
    counts = {r["mart"]: r["row_count"] for r in refresh.refresh_marts(Inputs(spark, sf001), target, AS_OF).collect()}
    assert set(counts) == set(refresh.MARTS)
    tables = _tables(spark, target)
    assert counts == {m: sum(rows.values()) for m, rows in tables.items()}
    again = refresh.refresh_marts(Inputs(spark, sf001), target, AS_OF)
    assert {r["mart"]: r["row_count"] for r in again.collect()} == counts
    assert _tables(spark, target) == tables


def test_restart_after_a_stop_inside_a_write_equals_an_uninterrupted_refresh(spark, sf001, scratch):
    clean, broken = os.path.join(scratch, "clean"), os.path.join(scratch, "broken")
    expected = {r["mart"]: r["row_count"] for r in refresh.refresh_marts(Inputs(spark, sf001), clean, AS_OF).collect()}

    seen = []

    def stop_after_two(name):
        seen.append(name)
        if len(seen) == 2:
            raise Stop

    with pytest.raises(Stop):
        refresh.refresh_marts(Inputs(spark, sf001), broken, AS_OF, on_published=stop_after_two)
    # Leave the third table half written, as a stop inside its write would.
    publish(shipping_details(Inputs(spark, sf001), AS_OF).limit(5), broken, "shipping_details", ["month_start"])
    restarted = refresh.refresh_restart(Inputs(spark, sf001), broken, AS_OF)
    assert {r["mart"]: r["row_count"] for r in restarted.collect()} == expected
    assert _tables(spark, broken) == _tables(spark, clean)
    twice = refresh.refresh_restart(Inputs(spark, sf001), broken, AS_OF)
    assert {r["mart"]: r["row_count"] for r in twice.collect()} == expected


def test_input_partitioning_does_not_change_the_tables(spark, sf001, scratch):
    inputs = Inputs(spark, sf001)
    shuffled = Inputs(spark, None, {t: inputs[t].repartition(7) for t in inputs})
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    refresh.refresh_marts(inputs, a, AS_OF)
    refresh.refresh_marts(shuffled, b, AS_OF)
    assert _tables(spark, a) == _tables(spark, b)


def test_refresh_without_stock_writes_empty_tables_with_columns(spark, scratch):
    target = os.path.join(scratch, "empty")
    world = stock_world([(4, 4, 0, 4, 0, 0)])
    refresh.refresh_marts(make_inputs(spark, **world), target, AS_OF)
    world["inventory_quantity"] = []
    counts = {r["mart"]: r["row_count"] for r in refresh.refresh_marts(make_inputs(spark, **world), target,
                                                                         AS_OF).collect()}
    assert counts["quantity_on_hand"] == 0 and counts["inventory_by_location"] == 0
    assert "qty_in_warehouse" in read_published(spark, target, "quantity_on_hand").columns
    assert refresh.read_mart(spark, target, "shipment_report").columns[-1] == "lithium_battery"


def test_incremental_runs_end_equal_to_a_full_build_even_after_a_stop(spark, sf001, scratch):
    inputs = Inputs(spark, sf001)
    target = os.path.join(scratch, "incremental")
    for as_of in (dt.date(2024, 3, 1), dt.date(2024, 9, 1)):
        incremental.shipping_details_incremental(inputs, target, as_of, dt.datetime.combine(as_of, dt.time()))
    # A run stopped after writing its version but before recording its state:
    # its folder is overwritten by the rerun.
    spark.read.parquet(os.path.join(target, "v=2")).limit(3).write.parquet(os.path.join(target, "v=3"))
    final = incremental.shipping_details_incremental(inputs, target, AS_OF, dt.datetime(2025, 6, 15))
    log = inputs["tran_log"].where("logged_at <= timestamp_ntz'2025-06-15 00:00:00'")
    expected = shipping_details(inputs.with_table("tran_log", log), AS_OF)
    assert spark_rows(final) == spark_rows(expected)
    assert spark_rows(incremental.current_table(inputs, target)) == spark_rows(expected)


def test_incremental_run_applies_orders_bins_and_declarations_that_came_late(spark, scratch):
    def pick(i, month, **values):
        at = ts(f"2025-{month:02d}-03 10:00:00")
        return {"tran_log_id": i, "started_at": at, "logged_at": at, "tran_type": "301", "warehouse_id": "02", "location_id": "A",
                "control_number": "O1", "item_number": 7, "tran_qty": 2} | values

    order = {"order_id": 1, "order_number": "O1", "type_id": 38}
    before = {"tran_log": [pick(1, 1), pick(2, 2, control_number="O2"), pick(3, 3, location_id="B"), pick(4, 4, item_number=8), pick(5, 5)],
              "warehouse_order": [order], "bin_location": [{"warehouse_id": "02", "location_id": "A"}],
              "warehouse_site": [{"warehouse_id": "02", "city": "Shelbyville"}], "hazmat_classification": [declaration()]}
    steps = [
        ({}, {1, 5}),
        ({"warehouse_order": [order, order | {"order_id": 2, "order_number": "O2"}]}, {1, 2, 5}),
        ({"bin_location": [{"warehouse_id": "02", "location_id": b, "hu_indicator": "H" if b == "B" else None} for b in "AB"]}, {1, 2, 3, 5}),
        ({"hazmat_classification": [declaration(), declaration(), declaration(product_id=8)]}, {1, 2, 3, 4, 5}),
        # Logged at the very time of the last mark.
        ({"tran_log": [*before["tran_log"], pick(6, 5)]}, {1, 2, 3, 4, 5, 6}),
        # The order of most picks is no longer a live one.
        ({"warehouse_order": [order | {"type_id": 1}, order | {"order_id": 2, "order_number": "O2"}]}, {2}),
    ]
    versions = []
    for changes, expected in steps:
        before |= changes
        inputs = make_inputs(spark, **before)
        kept = incremental.shipping_details_incremental(inputs, scratch, AS_OF)
        assert {r["tran_log_id"] for r in kept.collect()} == expected
        assert spark_rows(kept) == spark_rows(shipping_details(inputs, AS_OF))
        versions.append(dict(incremental._state(inputs, scratch)["held_in"]))
    # Months without a change keep the files that an earlier version wrote.
    assert [versions[3][dt.date(2025, month, 1)] for month in (1, 2, 3, 4)] == [1, 2, 3, 4]
