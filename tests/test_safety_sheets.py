"""Hazard classes suggested from safety sheets: accuracy on products kept out of learning, and odd sheets."""

from __future__ import annotations

from builders import declaration, make_inputs
from hazmart.plans import safety_sheets
from hazmart.sources.tables import Inputs
from rowhelpers import rows_of

# Made-up sheets for the tests.
ACID, FLAME = "Causes severe burns. Neutralise with soda", "Vapours ignite easily. 远离火源"


def sheet(sheet_id: int, product_id: int | None, text: str | None) -> dict:
    return {"sheet_id": sheet_id, "product_id": product_id, "language": None, "sheet_text": text}


def test_held_out_products_get_their_declared_class(spark, sf001):
    declared = {}
    for row in rows_of(Inputs(spark, sf001)["hazmat_classification"].where("trim(hazard_class) <> ''")):
        declared.setdefault(row["product_id"], set()).add(row["hazard_class"].strip(" "))
    rows = rows_of(safety_sheets.hazard_class_from_sheets(Inputs(spark, sf001)))
    held_out = [r for r in rows if r["held_out"]]
    assert all((r["product_id"] in declared) == r["held_out"] and 0 <= r["confidence"] <= 1 for r in rows)
    assert sum(r["suggested_class"] in declared[r["product_id"]] for r in held_out) >= 0.8 * len(held_out) > 40


def test_one_foreign_sheet_does_not_outvote_two_others(spark):
    declared = [declaration(product_id=i, hazard_class=c) for i in range(1, 30) for c in (" 8 " if i % 2 else "3",)]
    declared += [declaration(product_id=100, hazard_class=" "), declaration(product_id=101, hazard_class=None)]
    sheets = [sheet(i, i, ACID if i % 2 else FLAME) for i in range(1, 30)]
    sheets += [sheet(50, 100, ACID.upper()), sheet(51, 100, FLAME), sheet(52, 100, ACID), sheet(53, 101, "远离火源 " + "x" * 5000), sheet(54, 102, "?!"),
               sheet(55, 103, "  "), sheet(56, 104, None), sheet(57, None, ACID)]
    rows = rows_of(safety_sheets.hazard_class_from_sheets(make_inputs(spark, hazmat_classification=declared, safety_sheet=sheets)))
    found = {r["product_id"]: (r["held_out"], r["suggested_class"]) for r in rows}
    assert found == {100: (False, "8"), 101: (False, "3"), 102: (False, "8")} | {i: (True, "8" if i % 2 else "3") for i in range(5, 30, 5)}


def test_without_declared_classes_nothing_is_suggested(spark):
    [row] = rows_of(safety_sheets.hazard_class_from_sheets(make_inputs(spark, safety_sheet=[sheet(1, 1, ACID)])))
    assert (row["held_out"], row["suggested_class"], row["confidence"]) == (False, None, None)
    assert rows_of(safety_sheets.hazard_class_from_sheets(make_inputs(spark))) == []
