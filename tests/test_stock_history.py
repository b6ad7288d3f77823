"""Hand-computed cases of stock rebuilt from changes, and of months restated by late arrivals."""

from __future__ import annotations

import datetime as dt
import os

from builders import PRODUCT, declaration, frame, make_inputs, stock_world, ts
from compare import spark_rows
from hazmart.plans import inventory, pick_tracing, stock_history
from hazmart.streaming import stock
from rowhelpers import rows_of


def change(change_id: int, stock_id: int, day: str, qty: int | None = None, **values) -> dict:
    return {"change_id": change_id, "stock_id": stock_id, "change_type": "update", "changed_at": ts(f"{day} 12:00:00"), "product_id": PRODUCT,
            "warehouse_id": "02", "owner_id": 900, "qty_in_warehouse": qty, "qty_available": qty} | values


def removal(change_id: int, stock_id: int, day: str) -> dict:
    return change(change_id, stock_id, day, change_type="delete", product_id=None, warehouse_id=None, owner_id=None)


def test_month_ends_follow_moves_removals_and_late_rows(spark):
    changes = [change(1, 1, "2023-01-05", 10), change(3, 1, "2025-02-10", 7), change(2, 1, "2025-02-20", 99),  # 2 is older than 3
               change(4, 2, "2025-01-31", 5), removal(6, 2, "2025-03-02"), change(7, 3, "2025-03-31", 4, warehouse_id="01"),
               change(8, 3, "2025-04-01", 4), change(9, 4, "2025-03-01", 3, product_id=8), change(10, 5, "2025-03-01", 0)]
    inputs = make_inputs(spark, stock_change=changes + changes[:3], hazmat_classification=[declaration(), declaration()])
    rows = rows_of(stock_history.stock_month_ends(inputs, dt.date(2025, 4, 15), months=3))
    found = {(r["warehouse_id"], r["month_start"].month): (r["products"], r["records"], r["qty_in_warehouse"]) for r in rows}
    assert found == {("02", 1): (1, 2, 15), ("02", 2): (1, 2, 12), ("02", 3): (1, 1, 7), ("01", 3): (1, 1, 4)}


def test_months_are_restated_by_picks_that_arrived_late(spark):
    pick = lambda i, day, qty=2: {"tran_log_id": i, "started_at": ts(f"{day} 10:00:00"), "logged_at": ts(f"{day} 10:00:00"), "tran_type": "301",
                                  "warehouse_id": "02", "location_id": "A", "control_number": "O1", "item_number": PRODUCT, "tran_qty": qty}
    arrival = lambda i, at: {"tran_log_id": i, "batch_id": 1, "arrived_at": ts(at)}
    inputs = make_inputs(
        spark, tran_log=[pick(1, "2025-03-01"), pick(1, "2025-03-01"), pick(2, "2025-03-31", 5), pick(3, "2025-03-02", None), pick(4, "2025-04-01"), pick(5, "2025-05-01")],
        log_delivery=[arrival(1, "2025-03-02 00:00:00"), arrival(1, "2025-04-09 00:00:00"), arrival(2, "2025-04-01 00:00:00"), arrival(5, "2025-05-01 12:00:00")],
        bin_location=[{"warehouse_id": "02", "location_id": "A"}], warehouse_site=[{"warehouse_id": "02", "city": "Shelbyville"}],
        warehouse_order=[{"order_id": 1, "order_number": "O1", "type_id": 38}], hazmat_classification=[declaration()])
    rows = rows_of(pick_tracing.restated_shipments(inputs, dt.date(2025, 5, 20)))
    found = {r["month_start"].month: tuple(r[c] for c in ("picks_published", "picks_now", "qty_published", "qty_now", "last_arrived_at")) for r in rows}
    assert found == {3: (1, 3, 2, 7, ts("2025-04-01 00:00:00")), 4: (0, 1, 0, 2, None)}


def test_quantity_table_follows_changes_over_a_restart(spark, scratch):
    day = "2025-01-01"
    batches = [[change(1, 1, day, 10), change(2, 2, day, 5, owner_id=None), change(3, 3, day, 8)],
               [change(6, 1, day, 4), change(5, 1, day, 1000), removal(7, 3, day), change(8, 4, day, 0)],
               [change(4, 1, day, 2000), change(9, 2, day, 5, warehouse_id="01"), change(6, 1, day, 4), change(10, 3, day, 2, qty_on_hand=1)]]
    inputs = make_inputs(spark, **stock_world([], prices=(2.50, 3.00)))
    folder, target, checkpoint = (os.path.join(scratch, p) for p in ("in", "out", "checkpoint"))
    values = lambda row: {k: v for k, v in row.items() if k not in ("change_id", "stock_id", "change_type", "changed_at")}
    newest: dict[int, dict] = {}
    for number, rows in enumerate(batches):
        frame(spark, "stock_change", rows).coalesce(1).write.parquet(os.path.join(folder, f"part{number}"))
        query = stock.stock_from_changes(stock.read_change_stream(spark, os.path.join(folder, "*")), inputs, target, checkpoint)
        query.processAllAvailable()
        query.stop()
        for row in rows:
            newest[row["stock_id"]] = max(row, newest.get(row["stock_id"], row), key=lambda r: r["change_id"])
        records = [values(r) for r in newest.values() if r["change_type"] != "delete"]
        full = inventory.quantity_on_hand(inputs.with_table("inventory_quantity", frame(spark, "inventory_quantity", records)))
        kept = stock.read_quantities(spark, target)
        assert kept.columns == full.columns and spark_rows(kept) == spark_rows(full)
    assert sum(r["qty_in_warehouse"] for r in rows_of(kept)) == 2 * (4 + 5 + 2)  # each record at two prices


def test_records_are_kept_in_the_table_and_not_as_stream_state(spark, scratch):
    folder, target, checkpoint = (os.path.join(scratch, p) for p in ("in", "out", "checkpoint"))
    frame(spark, "stock_change", [change(1, 1, "2025-01-01", 10)]).write.parquet(folder)
    query = stock.stock_from_changes(stock.read_change_stream(spark, folder, None), make_inputs(spark, **stock_world([])), target, checkpoint)
    query.processAllAvailable()
    query.stop()
    assert not any(progress["stateOperators"] for progress in query.recentProgress)
    assert not stock.read_quantities(spark, target).isEmpty()


def test_quantity_table_is_empty_before_the_first_batch(spark, scratch):
    assert stock.read_quantities(spark, os.path.join(scratch, "none")).isEmpty()
