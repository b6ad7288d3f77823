"""Runnable reports: each function reads the raw tables at ``location`` and returns one report.

``location`` is a folder holding ``<table>.parquet`` for each input (or
``catalog:<database>``). ``as_of`` is the run date; it defaults to today,
resolved once per call. These are the functions a scheduler or notebook
calls; the composable DataFrame logic lives in :mod:`hazmart.plans`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hazmart.functions.scalars import BIN_WAREHOUSE_IDS, DEFAULT_MONTHS, LIVE_ORDER_TYPES, LIVE_STATUS, PICK_TRAN_TYPE
from hazmart.plans import (
    approximate,
    audits,
    catalog,
    catalog_reports,
    classification,
    declarations,
    forecast,
    hierarchy,
    imputation,
    ingest,
    inventory,
    named_tables,
    pick_tracing,
    refresh,
    safety_sheets,
    shipping,
    shipping_reports,
    stock_history,
    stock_reports,
)
from hazmart.sources.publish import publish, read_published
from hazmart.sources.storage import shared_folder
from hazmart.sources.tables import Inputs


def _inputs(spark: SparkSession, location: str) -> Inputs:
    return Inputs(spark, location)


# Reporting tables ----------------------------------------------------------
#
# Each function replaces its table under ``target``, a folder or
# ``catalog:<database>``, and returns it read back. Without a target the table
# goes to a new folder on the session's shared storage. Tables that a report
# is built from are published there first; with ``reuse`` those that the target
# already holds are taken as they are, whatever run date they were built for.

def _target(spark: SparkSession, target: str | None) -> str:
    return target or shared_folder(spark, "marts")


def _published(spark: SparkSession, target: str, name: str, publish: Callable[[], DataFrame], reuse: bool) -> DataFrame:
    if reuse:
        try:
            return refresh.read_mart(spark, target, name)
        except AnalysisException:  # not there yet
            pass
    return publish()


def quantity_on_hand(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Quantity and wholesale value of hazardous stock per product, warehouse, owner and price."""
    rows = inventory.quantity_on_hand(_inputs(spark, location))
    return refresh.publish_mart(rows, _target(spark, target), "quantity_on_hand")


def inventory_by_location(spark: SparkSession, location: str, target: str | None = None,
                          warehouse_ids: Sequence[str] = BIN_WAREHOUSE_IDS, reuse: bool = False) -> DataFrame:
    """Hazardous stock rows with hazard profile, repeated once per storage bin in ``warehouse_ids``."""
    inputs, target = _inputs(spark, location), _target(spark, target)
    stock = _published(spark, target, "quantity_on_hand", lambda: quantity_on_hand(spark, location, target), reuse)
    rows = inventory.inventory_by_location(
        stock, inputs["hazmat_classification"], inventory.storage_locations(inputs, warehouse_ids))
    return refresh.publish_mart(rows, target, "inventory_by_location")


def shipping_details(spark: SparkSession, location: str, as_of=None, target: str | None = None,
                     months: int = DEFAULT_MONTHS, tran_type: str = PICK_TRAN_TYPE,
                     order_types: Sequence[int] | None = LIVE_ORDER_TYPES) -> DataFrame:
    """Distinct picks of hazardous products for live orders in the trailing ``months``; ``order_types=None`` keeps all."""
    rows = shipping.shipping_details(_inputs(spark, location), as_of, months, tran_type, order_types)
    return refresh.publish_mart(rows, _target(spark, target), "shipping_details")


def shipment_report(spark: SparkSession, location: str, as_of=None, target: str | None = None, reuse: bool = False) -> DataFrame:
    """Shipping rows with numeric store order number, order total and stock hazard attributes."""
    target = _target(spark, target)
    stock = _published(spark, target, "inventory_by_location", lambda: inventory_by_location(spark, location, target), reuse)
    shipped = _published(spark, target, "shipping_details", lambda: shipping_details(spark, location, as_of, target), reuse)
    return refresh.publish_mart(shipping.shipment_report(shipped, stock), target, "shipment_report")


def supplier_details(spark: SparkSession, location: str, target: str | None = None,
                     status_name: str = LIVE_STATUS) -> DataFrame:
    """Catalog products of one status (live ones by default) with each supplier's hazard profile for the SKU."""
    inputs = _inputs(spark, location)
    rows = catalog.supplier_details(catalog.product_catalog(inputs), inputs["hazmat_classification"], status_name)
    return refresh.publish_mart(rows, _target(spark, target), "supplier_details")


# Reusable stages -----------------------------------------------------------

def product_hazard_profile(spark: SparkSession, location: str) -> DataFrame:
    """One hazard profile per product, SKU, class and product name."""
    return classification.product_hazard_profile(_inputs(spark, location)["hazmat_classification"])


def supplier_hazard_profile(spark: SparkSession, location: str) -> DataFrame:
    """One hazard profile per product, SKU, class and supplier."""
    return classification.supplier_hazard_profile(_inputs(spark, location)["hazmat_classification"])


def storage_locations(spark: SparkSession, location: str) -> DataFrame:
    """Distinct bins holding a hazardous product in a reported warehouse."""
    return inventory.storage_locations(_inputs(spark, location))


def pick_lines(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Distinct picks of any product for live orders in the trailing 24 months."""
    return shipping.pick_lines(_inputs(spark, location), as_of)


def order_totals(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Hazardous quantity picked per order number in the trailing window."""
    return shipping.order_totals(shipping.shipping_details(_inputs(spark, location), as_of))


def classified_products(spark: SparkSession, location: str) -> DataFrame:
    """Distinct product ids with a hazard declaration: the products every report treats as hazardous."""
    return classification.classified_products(_inputs(spark, location)["hazmat_classification"])


def priced_stock(spark: SparkSession, location: str) -> DataFrame:
    """Positive hazardous stock summed per product, warehouse and owner, with SKU, warehouse name, owner and price."""
    return inventory.priced_stock(_inputs(spark, location))


def stock_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Quantity sums and net quantities per stock key, before valuation."""
    return inventory.stock_rollup(_inputs(spark, location))


def stocked_product_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Distinct hazard attributes of products in stock now, as attached to shipment report rows."""
    inputs = _inputs(spark, location)
    return inventory.stocked_product_attributes(inventory.inventory_by_location(
        inventory.quantity_on_hand(inputs), inputs["hazmat_classification"], inventory.storage_locations(inputs)))


def product_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Denormalized catalog: product x class x supplier with status, reason and country."""
    return catalog.product_catalog(_inputs(spark, location))


# Stock breakdowns ----------------------------------------------------------

def stock_by_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock totals per warehouse: products, quantities, value and unpriced rows."""
    return stock_reports.stock_by_warehouse(_inputs(spark, location))


def stock_by_owner_supplier(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock totals per owning supplier, unknown owners as one group."""
    return stock_reports.stock_by_owner_supplier(_inputs(spark, location))


def stock_by_hazard_class(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock per warehouse and product hazard class."""
    return stock_reports.stock_by_hazard_class(_inputs(spark, location))


def stock_by_un_number(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock on hand per product UN number."""
    return stock_reports.stock_by_un_number(_inputs(spark, location))


def stock_by_packing_group(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock per warehouse and most severe declared packing group."""
    return stock_reports.stock_by_packing_group(_inputs(spark, location))


def lithium_battery_stock(spark: SparkSession, location: str) -> DataFrame:
    """Stock of products declared as lithium batteries, per warehouse."""
    return stock_reports.lithium_battery_stock(_inputs(spark, location))


def top_stock_value_per_warehouse(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The most valuable hazardous products of each warehouse, ties kept."""
    return stock_reports.top_stock_value_per_warehouse(_inputs(spark, location), k)


def bin_hazard_mix(spark: SparkSession, location: str) -> DataFrame:
    """Hazard classes stored together in each reported bin."""
    return stock_reports.bin_hazard_mix(_inputs(spark, location))


def unpriced_hazmat_stock(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock rows without a wholesale price."""
    return stock_reports.unpriced_hazmat_stock(_inputs(spark, location))


def unbinned_hazmat_stock(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous stock per product and warehouse with no listed storage bin."""
    return stock_reports.unbinned_hazmat_stock(_inputs(spark, location))


def stocked_not_shipped(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Hazardous products in stock with no pick in the trailing window."""
    return stock_reports.stocked_not_shipped(_inputs(spark, location), as_of)


def days_of_cover(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Days the available stock of each product lasts at its recent pick rate."""
    return stock_reports.days_of_cover(_inputs(spark, location), as_of)


def location_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    """Location-table rows per stock row of each product and warehouse."""
    return stock_reports.location_fanout_audit(_inputs(spark, location))


def stock_rows_dropped_audit(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous inventory rows per first reason they miss the quantity table."""
    return stock_reports.stock_rows_dropped_audit(_inputs(spark, location))


# Shipping breakdowns -------------------------------------------------------

def monthly_hazmat_shipments(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Monthly hazardous picks per warehouse: lines, orders, products and quantity."""
    return shipping_reports.monthly_hazmat_shipments(_inputs(spark, location), as_of)


def shipments_by_hazard_class_month(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Monthly hazardous picks per hazard class."""
    return shipping_reports.shipments_by_hazard_class_month(_inputs(spark, location), as_of)


def shipments_by_un_number(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Hazardous picks per UN number over the trailing window."""
    return shipping_reports.shipments_by_un_number(_inputs(spark, location), as_of)


def shipments_month_over_month(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Monthly hazardous pick quantity per warehouse against the previous month."""
    return shipping_reports.shipments_month_over_month(_inputs(spark, location), as_of)


def shipments_running_total(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Cumulative monthly hazardous pick quantity per warehouse."""
    return shipping_reports.shipments_running_total(_inputs(spark, location), as_of)


def top_shipped_products(spark: SparkSession, location: str, as_of=None, k: int = 20) -> DataFrame:
    """The hazardous products picked in the largest quantity, ties kept."""
    return shipping_reports.top_shipped_products(_inputs(spark, location), as_of, k=k)


def order_hazard_class_mix(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Per order, the distinct hazard classes picked together."""
    return shipping_reports.order_hazard_class_mix(_inputs(spark, location), as_of)


def orders_over_hazmat_limit(spark: SparkSession, location: str, limit: int,
                             as_of=None) -> DataFrame:
    """Orders whose hazardous pick total exceeds ``limit``."""
    return shipping_reports.orders_over_hazmat_limit(_inputs(spark, location), limit, as_of)


def hu_indicator_split(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Monthly hazardous picks split by handling-unit indicator."""
    return shipping_reports.hu_indicator_split(_inputs(spark, location), as_of)


def order_type_mix(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Hazardous picks per order type and month, live and non-live."""
    return shipping_reports.order_type_mix(_inputs(spark, location), as_of)


def shipped_not_stocked(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Hazardous products picked in the window with no positive stock now."""
    return shipping_reports.shipped_not_stocked(_inputs(spark, location), as_of)


# Catalog and supplier breakdowns -------------------------------------------

def supplier_hazmat_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Per supplier, live hazardous SKUs with their hazard classes and UN numbers."""
    return catalog_reports.supplier_hazmat_portfolio(_inputs(spark, location))


def supplier_group_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Live hazardous SKUs rolled up to each supplier group's top parent."""
    return catalog_reports.supplier_group_portfolio(_inputs(spark, location))


def status_reason_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous SKUs per catalog status and status reason."""
    return catalog_reports.status_reason_breakdown(_inputs(spark, location))


def live_hazmat_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Live hazardous SKUs and suppliers per product country."""
    return catalog_reports.live_hazmat_by_country(_inputs(spark, location))


def live_skus_without_profile(spark: SparkSession, location: str) -> DataFrame:
    """Live hazardous SKU and supplier pairs with no declaration from that supplier."""
    return catalog_reports.live_skus_without_profile(_inputs(spark, location))


def supplier_parent_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Each supplier's top parent through any number of parent links."""
    return hierarchy.supplier_parent_rollup(_inputs(spark, location)["supplier_master"])


# Audits ----------------------------------------------------------------------

def profile_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Hazard attributes on which a product's declarations disagree."""
    return audits.profile_conflicts(_inputs(spark, location)["hazmat_classification"])


def classification_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous products with attributes never declared."""
    return audits.classification_gaps(_inputs(spark, location)["hazmat_classification"])


def store_order_parse_audit(spark: SparkSession, location: str) -> DataFrame:
    """Orders by outcome of parsing the store order number."""
    return audits.store_order_parse_audit(_inputs(spark, location)["warehouse_order"])


def duplicate_pick_audit(spark: SparkSession, location: str) -> DataFrame:
    """Repeated rows and repeated ids in the transaction log."""
    return audits.duplicate_pick_audit(_inputs(spark, location)["tran_log"])


def late_pick_audit(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """How late hazardous picks are logged per warehouse and month, against the streaming lateness."""
    inputs = _inputs(spark, location)
    return audits.late_pick_audit(inputs["tran_log"], inputs["hazmat_classification"], as_of)


def ingest_validate_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Validate the twelve inputs against their declared schemas and count them."""
    return ingest.ingest_validate_inputs(_inputs(spark, location))


# Approximate statistics ------------------------------------------------------

def approx_distinct_orders(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Estimated distinct hazardous orders per warehouse and month."""
    return approximate.approx_distinct_orders(_inputs(spark, location), as_of)


def approx_pick_quantiles(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Approximate median and 95th percentile of pick quantity per hazard class."""
    return approximate.approx_pick_quantiles(_inputs(spark, location), as_of)


def approx_heavy_products(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Products with at least one percent of hazardous pick lines."""
    return approximate.approx_heavy_products(_inputs(spark, location), as_of)


# Tracing and history -----------------------------------------------------------

def hazard_profile_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each product's hazard profile, with the period it was valid."""
    return declarations.hazard_profile_history(_inputs(spark, location)["hazmat_classification"])


def picks_as_declared(spark: SparkSession, location: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each hazardous pick with the hazard class and UN number declared by then, and now."""
    return declarations.picks_as_declared(_inputs(spark, location), as_of, months)


def rejected_picks(spark: SparkSession, location: str, as_of=None, target: str | None = None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Hazardous picks with an unknown bin, order or warehouse, published as a table of their own and read back."""
    target = _target(spark, target)
    publish(pick_tracing.rejected_picks(_inputs(spark, location), as_of, months), target, "rejected_picks", sort_by=["warehouse_id", "started_at"])
    return read_published(spark, target, "rejected_picks")


def dangerous_goods_manifest(spark: SparkSession, location: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """One dangerous-goods paper per order: its hazardous products, their declarations and quantities."""
    return pick_tracing.dangerous_goods_manifest(_inputs(spark, location), as_of, months)


def recall_trace(spark: SparkSession, location: str, reason: str = "Safety recall") -> DataFrame:
    """Bins and orders of hazardous products that were discontinued for ``reason``."""
    return pick_tracing.recall_trace(_inputs(spark, location), reason)


def restated_shipments(spark: SparkSession, location: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """How far each month's hazardous picks changed after they were first published."""
    return pick_tracing.restated_shipments(_inputs(spark, location), as_of, months)


def stock_month_ends(spark: SparkSession, location: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Hazardous stock per warehouse at each month's end, rebuilt from the stock changes."""
    return stock_history.stock_month_ends(_inputs(spark, location), as_of, months)


def bin_stock_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Hazardous quantity in storage bins against the stock snapshot."""
    return stock_reports.bin_stock_reconciliation(_inputs(spark, location))


def supplier_declaration_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per supplier, the share of its live hazardous SKUs that it has declared."""
    return catalog_reports.supplier_declaration_coverage(_inputs(spark, location))


# Models ----------------------------------------------------------------------

def hazard_class_imputation(spark: SparkSession, location: str) -> DataFrame:
    """Suggested hazard class and UN number for declarations that lack them."""
    return imputation.hazard_class_imputation(_inputs(spark, location))


def hazard_class_from_sheets(spark: SparkSession, location: str) -> DataFrame:
    """Suggested hazard class of products without a declared one, from the wording of their safety sheets."""
    return safety_sheets.hazard_class_from_sheets(_inputs(spark, location))


def pick_volume_forecast(spark: SparkSession, location: str, as_of=None, horizon: int = 3) -> DataFrame:
    """Forecast of the next months' hazardous pick quantity per warehouse."""
    return forecast.pick_volume_forecast(_inputs(spark, location), as_of, horizon=horizon)


# Refresh -----------------------------------------------------------------------

def refresh_marts(spark: SparkSession, location: str, target: str | None = None, as_of=None) -> DataFrame:
    """Rebuild and publish the five reporting tables; returns (mart, row_count).

    Without ``target`` the tables go to a new folder under the session's
    checkpoint folder.
    """
    target = target or shared_folder(spark, "refresh")
    return refresh.refresh_marts(_inputs(spark, location), target, as_of)


def refresh_restart(spark: SparkSession, location: str, target: str, as_of=None) -> DataFrame:
    """Finish a stopped refresh at ``target`` with the same inputs and run date."""
    return refresh.refresh_restart(_inputs(spark, location), target, as_of)


def publish_named_tables(spark: SparkSession, location: str, database: str, as_of=None, **choices) -> DataFrame:
    """Rebuild the five reporting tables as named tables of ``database``; ``choices`` as in :mod:`hazmart.plans.named_tables`."""
    return named_tables.publish_named_tables(_inputs(spark, location), database, as_of, **choices)
