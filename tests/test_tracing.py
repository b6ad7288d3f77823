"""Hand-computed cases for declarations over time, rejected picks, order papers, recalls and bin reconciliation."""

from __future__ import annotations

import datetime as dt
import re

from builders import declaration, make_inputs, ts
from hazmart.plans import catalog_reports, classification, declarations, pick_tracing, stock_reports
from hazmart.plans.shipping import hazardous_picks, shipping_details
from hazmart.sources.tables import Inputs
from rowhelpers import rows_of

AS_OF = dt.date(2025, 6, 15)


def pick(tran_log_id: int, started_at: str = "2025-03-01 10:00:00", **values) -> dict:
    return {"tran_log_id": tran_log_id, "started_at": ts(started_at), "logged_at": ts(started_at), "tran_type": "301", "warehouse_id": "02",
            "location_id": "A", "control_number": "O1", "item_number": 7, "tran_qty": 2} | values


def world(spark, picks: list[dict], declared: list[dict], **tables) -> Inputs:
    rows = {
        "tran_log": picks, "hazmat_classification": declared,
        "bin_location": [{"warehouse_id": w, "location_id": "A", "hu_indicator": h} for w, h in (("02", "H"), ("02", "I"), ("77", "H"))],
        "warehouse_site": [{"warehouse_id": "02", "warehouse_name": "South", "city": "Shelbyville"}],
        "warehouse_order": [{"order_id": i, "order_number": n, "type_id": t, "store_order_number": s}
                            for i, n, t, s in ((1, "O1", 38, "b"), (2, "O1", 414, "a"), (3, "O2", 416, None), (4, "return", 1, "x"), (5, "untyped", None, "x"))],
    }
    return make_inputs(spark, **(rows | tables))


def test_versions_begin_only_when_an_attribute_rises(spark):
    day = lambda d: ts(f"2024-01-{d:02d} 00:00:00")
    rows = [declaration(declared_at=day(1), hazard_class=None, un_number=None), declaration(declared_at=day(2), hazard_class="3", un_number=None),
            declaration(declared_at=day(2), hazard_class="5", un_number=None), declaration(declared_at=day(3), hazard_class="4", un_number=None),
            declaration(declared_at=day(4), hazard_class="1", un_number="UN1"), declaration(declared_at=day(4), hazard_class="1", un_number="UN1")]
    table = make_inputs(spark, hazmat_classification=rows)["hazmat_classification"]
    found = sorted((r["valid_from"], r["valid_to"], r["hazard_class"], r["un_number"]) for r in rows_of(declarations.hazard_profile_history(table)))
    assert found == [(day(1), day(2), None, None), (day(2), day(4), "5", None), (day(4), None, "5", "UN1")]


def test_latest_versions_are_the_profiles(spark, sf001):
    table = Inputs(spark, sf001)["hazmat_classification"]
    profiles = classification.product_hazard_profile(table)
    latest = declarations.hazard_profile_history(table).where("valid_to is null").select(*profiles.columns)
    assert latest.exceptAll(profiles).isEmpty() and latest.count() == profiles.count()


def test_picks_meet_what_was_declared_by_then(spark):
    declared = [declaration(declared_at=ts("2025-03-01 10:00:00"), hazard_class="3", un_number="UN1"),
                declaration(declared_at=ts("2025-04-30 23:00:00"), hazard_class="8", un_number=None)]
    times = ["2025-03-01 09:59:59", "2025-03-01 10:00:00", "2025-04-30 22:59:59", "2025-04-30 23:00:00", "2025-06-15 00:00:00", "2023-06-15 00:00:00"]
    rows = rows_of(declarations.picks_as_declared(world(spark, [pick(i, t) for i, t in enumerate(times)], declared), AS_OF))
    found = {r["tran_log_id"]: (r["status"], r["hazard_class_then"], r["un_number_then"]) for r in rows}
    assert len(rows) == 6 and {r["hazard_class_now"] for r in rows} == {"8"}
    assert found == {0: ("undeclared", None, None), 1: ("changed", "3", "UN1"), 2: ("changed", "3", "UN1"), 3: ("same", "8", "UN1"),
                     4: ("same", "8", "UN1"), 5: ("undeclared", None, None)}


def test_rejected_picks_have_all_reasons(spark):
    picks = [pick(1), pick(2, location_id="a"), pick(2, location_id="a"), pick(3, control_number="none", warehouse_id="99"), pick(4, control_number="return", location_id="?"),
             pick(5, warehouse_id="77"), pick(6, item_number=8, location_id="?"), pick(7, tran_type="302", location_id="?"), pick(8, control_number="untyped")]
    rows = rows_of(pick_tracing.rejected_picks(world(spark, picks, [declaration()]), AS_OF))
    assert sorted((r["tran_log_id"], r["reasons"]) for r in rows) == [(2, ["no_bin"]), (3, ["no_bin", "no_order", "no_warehouse"]), (5, ["no_warehouse"])]


def test_rejected_and_shipped_picks_split_the_candidates(spark, odd):
    inputs = Inputs(spark, odd)
    ids = lambda df: {r[0] for r in df.select("tran_log_id").collect()}
    rejected, shipped = ids(pick_tracing.rejected_picks(inputs, AS_OF)), ids(shipping_details(inputs, AS_OF))
    dead = inputs["warehouse_order"].groupBy("order_number").agg({"type_id": "collect_set"}).collect()
    dead = {number for number, types in dead if not set(types) & {38, 414, 416, 419}}
    candidates = {r.tran_log_id for r in hazardous_picks(inputs, AS_OF).collect() if r.control_number not in dead}
    assert rejected and shipped and not rejected & shipped and rejected | shipped == candidates


def test_manifest_counts_a_pick_once_per_order_number(spark):
    declared = [declaration(hazard_class="9", un_number=None, packing_group="I"), declaration(hazard_class="3", un_number=None, packing_group="II"),
                declaration(product_id=8, hazard_class="3", un_number="UN1")]
    picks = [pick(1), pick(1), pick(2, "2025-03-02 00:00:00", tran_qty=5), pick(3, item_number=8, tran_qty=None), pick(4, control_number="O2", item_number=8)]
    rows = {r["order_number"]: r for r in rows_of(pick_tracing.dangerous_goods_manifest(world(spark, picks, declared), AS_OF))}
    first = rows["O1"]
    assert [tuple(x) for x in first["lines"]] == [(7, None, "9", "II", None, 7), (8, "UN1", "3", None, None, None)]
    assert (first["order_ids"], first["incomplete_lines"], first["last_picked_at"]) == ([1, 2], 1, ts("2025-03-02 00:00:00"))
    assert (rows["O2"]["order_ids"], rows["O2"]["incomplete_lines"], rows["O2"]["lines"][0]["qty"]) == ([3], 0, 2)


def test_recall_lists_bins_and_orders(spark):
    catalog = [{"sku": "S", "stock_product_id": p, "discontinued_reason_id": r, "status_id": 1, "class_ids": []} for p, r in ((7, 5), (8, 6), (9, 5))]
    reasons = [{"code_type": "discontinued_reason", "code_id": 5, "label": "Safety recall"}, {"code_type": "sell_reason", "code_id": 6, "label": "Safety recall"}]
    items = [{"item_id": i, "product_id": p, "warehouse_id": "02", "location_id": "A", "stored_qty": 4} for i, p in ((1, 7), (1, 7), (2, 7), (3, 8), (4, 9))]
    picks = [pick(1, "2001-01-01 00:00:00"), pick(1, "2001-01-01 00:00:00"), pick(2, control_number="none", tran_qty=None), pick(3, item_number=8)]
    inputs = world(spark, picks, [declaration(), declaration(product_id=8)], catalog_product=catalog, code_lookup=reasons, stored_item=items)
    found = [(r["place"], r["reference"], r["quantity"], r["store_order_numbers"]) for r in rows_of(pick_tracing.recall_trace(inputs))]
    assert sorted(found, key=str) == [("bin", "A", 8, None), ("order", "O1", 2, ["a", "b"]), ("order", "none", None, [])]


def test_bins_and_stock_are_compared_per_product_and_warehouse(spark):
    items = [{"item_id": i, "product_id": p, "warehouse_id": w, "location_id": b, "stored_qty": 3}
             for i, p, w, b in ((1, 7, "02", "A"), (1, 7, "02", "A"), (2, 7, "02", "A"), (1, 7, "02", "B"), (3, 7, "01", "A"), (4, 8, "02", "A"), (5, 7, "03", "A"))]
    stock = [{"product_id": 7, "warehouse_id": w, "qty_in_warehouse": q} for w, q in (("02", 4), ("02", 4), ("02", -9), ("05", 6), ("99", 1))]
    rows = rows_of(stock_reports.bin_stock_reconciliation(make_inputs(spark, stored_item=items, inventory_quantity=stock, hazmat_classification=[declaration()])))
    assert sorted(tuple(r.values())[1:] for r in rows) == [("02", 2, 9, 8, 1), ("03", 1, 3, None, 3), ("05", 0, None, 6, -6)]


def test_coverage_counts_each_sku_once(spark):
    catalog = [{"sku": s, "status_id": 1, "class_ids": [1, 2]} for s in ("A", "B", "C")]
    codes = [{"code_type": "product_status", "code_id": 1, "label": "Live Product"}]
    codes += [{"code_type": "class", "code_id": i, "label": f"CL-{i}"} for i in (1, 2)]
    parts = [{"sku": s, "supplier_id": 5} for s in ("A", "A", "B")]
    declared = [declaration(sku="A", supplier_id=5), declaration(sku="B", supplier_id=6), declaration(sku="C", supplier_id=None)]
    inputs = make_inputs(spark, catalog_product=catalog, code_lookup=codes, supplier_part=parts, hazmat_classification=declared,
                         supplier_master=[{"supplier_id": 5, "supplier_name": "Acme "}])
    found = {r["supplier_id"]: tuple(r.values())[1:] for r in rows_of(catalog_reports.supplier_declaration_coverage(inputs))}
    assert found == {5: ("Acme ", 2, 1, 0.5), None: (None, 1, 0, 0.0)}


def test_versions_repeated_by_month_are_not_broadcast(spark):
    declared = [declaration()]
    result = declarations.picks_as_declared(world(spark, [pick(1)], declared), AS_OF)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[item_number#\d+L, month_start#\d+\]", plan)
