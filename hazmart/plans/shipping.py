"""Picks of live orders over a trailing window, and the shipment report.

``pick_lines`` turns the warehouse transaction log into distinct pick rows
with calendar columns, a warehouse label and the bin's handling-unit
indicator. ``shipping_details`` keeps the picks of hazardous products;
``shipment_report`` adds each order's hazardous total and the product's
current stock hazard attributes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import (
    DEFAULT_MONTHS,
    LIVE_ORDER_TYPES,
    PICK_TRAN_TYPE,
    in_trailing_window,
    month_label,
    month_start,
    parse_int64,
    resolve_as_of,
    warehouse_label,
)
from hazmart.operators.relational import keep_members, with_group_total
from hazmart.sources.tables import Inputs

PICK_LINE_COLUMNS: tuple[str, ...] = (
    "tran_log_id", "start_date", "month_name", "started_at", "month_start", "warehouse_label",
    "item_number", "tran_qty", "hu_indicator", "order_number", "order_id", "store_order_number",
)
SHIPPING_COLUMNS: tuple[str, ...] = (*PICK_LINE_COLUMNS, "hazmat_product_id")

REPORT_ATTRIBUTES: tuple[str, ...] = (
    "product_id", "sku", "class_ref", "product_name", "class_id", "haz_goods", "un_number",
    "battery_included", "hazard_class", "packing_group", "haz_weight", "lithium_battery",
)
SHIPMENT_REPORT_COLUMNS: tuple[str, ...] = (
    "store_order_number_int", *SHIPPING_COLUMNS, "total_order_number", "total_hazmat_qty", *REPORT_ATTRIBUTES,
)


def window_picks(tran_log: DataFrame, as_of: dt.date, months: int = DEFAULT_MONTHS,
                 tran_type: str = PICK_TRAN_TYPE) -> DataFrame:
    """Log rows of the given type that started inside the trailing window (pushed into the scan)."""
    return tran_log.where((F.col("tran_type") == tran_type) & in_trailing_window(F.col("started_at"), as_of, months))


def matched_picks(picks: DataFrame, inputs: Inputs, order_types: Sequence[int] | None = LIVE_ORDER_TYPES) -> DataFrame:
    """Picks matched to every bin row, order row and warehouse row; unmatched picks drop out.

    The bin and warehouse tables are small lookup tables (broadcast after
    a size check); orders grow with the business and are joined by order
    number with a shuffle. ``order_types=None`` keeps every order type.
    """
    bins = inputs.lookup("bin_location").select("warehouse_id", "location_id", "hu_indicator")
    orders = inputs["warehouse_order"]
    if order_types is not None:
        orders = orders.where(F.col("type_id").isin(list(order_types)))
    orders = orders.select(F.col("order_number").alias("control_number"), "order_id", "store_order_number", "type_id")
    sites = inputs.lookup("warehouse_site").select("warehouse_id", "city")
    return (picks
            .join(bins, ["warehouse_id", "location_id"], "inner")
            .join(sites, "warehouse_id", "inner")
            .join(orders, "control_number", "inner"))


def pick_line_projection(extra: Sequence[str] = ()) -> list:
    """Columns of a pick line from matched picks (``extra`` columns appended)."""
    ts = F.col("started_at")
    return [
        "tran_log_id",
        F.to_date(ts).alias("start_date"),
        month_label(ts).alias("month_name"),
        "started_at",
        month_start(ts).alias("month_start"),
        warehouse_label(F.col("warehouse_id"), F.col("city")).alias("warehouse_label"),
        "item_number", "tran_qty", "hu_indicator",
        F.col("control_number").alias("order_number"),
        "order_id", "store_order_number", *extra,
    ]


def pick_lines(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct picks of any product for live orders in the trailing window."""
    as_of = resolve_as_of(as_of)
    picks = window_picks(inputs["tran_log"], as_of, months)
    return matched_picks(picks, inputs).select(*pick_line_projection()).distinct()


def hazardous_picks(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS, tran_type: str = PICK_TRAN_TYPE) -> DataFrame:
    """Window picks of hazardous products, before matching (semi join first keeps later joins small)."""
    as_of = resolve_as_of(as_of)
    picks = window_picks(inputs["tran_log"], as_of, months, tran_type)
    return keep_members(picks, inputs["hazmat_classification"], "item_number", "product_id")


def shipping_details(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS, tran_type: str = PICK_TRAN_TYPE,
                     order_types: Sequence[int] | None = LIVE_ORDER_TYPES) -> DataFrame:
    """Distinct picks of hazardous products for live orders in the trailing window."""
    matched = matched_picks(hazardous_picks(inputs, as_of, months, tran_type), inputs, order_types)
    return matched.select(*pick_line_projection([F.col("item_number").alias("hazmat_product_id")])).distinct()


def shipping_with_warehouse(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The shipping rows with the log's warehouse id (kept even when the label is NULL)."""
    matched = matched_picks(hazardous_picks(inputs, as_of, months), inputs)
    return matched.select(*pick_line_projection([F.col("item_number").alias("hazmat_product_id"),
                                                  "warehouse_id"])).distinct()


def order_totals(shipping: DataFrame) -> DataFrame:
    """Hazardous quantity per order number over the shipping rows (partial aggregation before the shuffle)."""
    return shipping.groupBy("order_number").agg(F.sum("tran_qty").alias("total_hazmat_qty"))


def shipment_report(shipping: DataFrame, location_rows: DataFrame) -> DataFrame:
    """Shipping rows with numeric store order number, order total and stock hazard attributes.

    The order total is computed on the shipping rows before attributes are
    attached, so attribute fan-out never inflates it. A shipped product with
    no stock row gets NULL attributes; one with several distinct attribute
    rows repeats its shipping line once per attribute row.
    """
    with_totals = with_group_total(shipping, "order_number", "tran_qty", "total_hazmat_qty").withColumn(
        "total_order_number", F.col("order_number"))
    attributes = location_rows.select(*REPORT_ATTRIBUTES).distinct()  # the stocked product attributes
    return (with_totals
            .join(attributes, with_totals["item_number"] == attributes["product_id"], "left")
            .select(parse_int64(F.col("store_order_number")).alias("store_order_number_int"),
                    *[with_totals[c] for c in SHIPPING_COLUMNS],
                    "total_order_number", "total_hazmat_qty", *REPORT_ATTRIBUTES))
