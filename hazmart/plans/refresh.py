"""Full refresh of the five reporting tables, with restart after a stop.

A refresh validates all twelve inputs, then builds and publishes, in order,
``quantity_on_hand``, ``inventory_by_location``, ``shipping_details``,
``shipment_report`` (from the two tables just published, which also cuts the
plan's lineage) and ``supplier_details``. Each published table replaces the
previous one in full.

Restart protocol: a refresh first records itself (run id, run date, inputs,
``running``) under ``<target>/_refresh``. After each table's write commits,
a commit record with the run id is written. A restart of an unfinished
refresh with the same run date and inputs skips the tables committed by
that run and rewrites every other table in full, so files of an interrupted
write never survive. A finished refresh is marked ``complete``; restarting
it again changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazmart.functions.scalars import DEFAULT_MONTHS, resolve_as_of
from hazmart.plans.catalog import product_catalog, supplier_details
from hazmart.plans.inventory import inventory_by_location, quantity_on_hand, storage_locations
from hazmart.plans.shipping import SHIPMENT_REPORT_COLUMNS, SHIPPING_COLUMNS, shipment_report, shipping_details
from hazmart.sources.publish import committed, publish, read_published, record_commit
from hazmart.sources.schemas import INPUT_SCHEMAS
from hazmart.sources.tables import Inputs

MARTS: tuple[str, ...] = (
    "quantity_on_hand", "inventory_by_location", "shipping_details", "shipment_report", "supplier_details",
)

# The pick tables cover 24 months and are filtered by month on the dashboard:
# one folder per month lets readers skip the rest.
PARTITIONS: dict[str, list[str]] = {"shipping_details": ["month_start"], "shipment_report": ["month_start"]}
SORTS: dict[str, list[str]] = {
    "quantity_on_hand": ["warehouse_id", "product_id"], "inventory_by_location": ["warehouse_id", "product_id"],
    "shipping_details": ["item_number"], "shipment_report": ["item_number"], "supplier_details": ["sku"],
}
COLUMNS: dict[str, tuple[str, ...]] = {
    "shipping_details": SHIPPING_COLUMNS, "shipment_report": SHIPMENT_REPORT_COLUMNS,
}


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A published reporting table, with its columns in report order."""
    columns = COLUMNS.get(name)
    return read_published(spark, target, name, list(columns) if columns else None)


def publish_mart(df: DataFrame, target: str, name: str) -> DataFrame:
    """Replace a reporting table with the rows of ``df``; returns it read back."""
    publish(df, target, name, PARTITIONS.get(name), SORTS[name])
    return read_mart(df.sparkSession, target, name)


_STATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("inputs", T.StringType()),
    T.StructField("status", T.StringType()),
])


def _write_state(spark: SparkSession, target: str, run_id: str, as_of: str, inputs: str, status: str) -> None:
    state = spark.createDataFrame([(run_id, as_of, inputs, status)], _STATE_SCHEMA)
    state.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "_refresh"))


def _read_state(spark: SparkSession, target: str):
    try:
        return spark.read.schema(_STATE_SCHEMA).parquet(os.path.join(target, "_refresh")).first()
    except AnalysisException:
        return None


def _build(name: str, inputs: Inputs, target: str, as_of, months: int) -> DataFrame:
    spark = inputs.spark
    if name == "quantity_on_hand":
        return quantity_on_hand(inputs)
    if name == "inventory_by_location":
        quantity = read_published(spark, target, "quantity_on_hand")
        return inventory_by_location(quantity, inputs["hazmat_classification"], storage_locations(inputs))
    if name == "shipping_details":
        return shipping_details(inputs, as_of, months)
    if name == "shipment_report":
        return shipment_report(read_mart(spark, target, "shipping_details"),
                               read_mart(spark, target, "inventory_by_location"))
    if name == "supplier_details":
        return supplier_details(product_catalog(inputs), inputs["hazmat_classification"])
    raise KeyError(name)


def row_counts(spark: SparkSession, target: str, run_id: str, marts=MARTS) -> DataFrame:
    """(mart, row_count) of the run's published tables, as counted from their files at commit."""
    records = spark.read.parquet(os.path.join(target, "_commits")).where(F.col("run_key") == run_id)
    order = F.array_position(F.array(*[F.lit(m) for m in marts]), F.col("table"))
    return records.where(order > 0).select(F.col("table").alias("mart"), F.col("row_count").cast("bigint"))


def refresh_marts(inputs: Inputs, target: str, as_of=None, months: int = DEFAULT_MONTHS, resume: bool = False,
                  on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Rebuild and publish the five reporting tables; returns their row counts.

    ``target`` is a folder. ``as_of`` is resolved once and used by every table. With ``resume`` an
    unfinished refresh of the same run date and inputs is continued instead
    of started over. ``on_published(name)`` is called after each table commits.
    """
    spark = inputs.spark
    as_of = resolve_as_of(as_of)
    for table in INPUT_SCHEMAS:
        inputs[table]
    source = str(inputs.location)
    state = _read_state(spark, target) if resume else None
    if state is not None and state["as_of"] == as_of.isoformat() and state["inputs"] == source:
        run_id = state["run_id"]
        done = committed(spark, target, run_id)
    else:
        run_id = uuid.uuid4().hex
        done = {}
        _write_state(spark, target, run_id, as_of.isoformat(), source, "running")
    for name in MARTS:
        if name in done:
            continue
        publish_mart(_build(name, inputs, target, as_of, months), target, name)
        record_commit(spark, target, name, run_id)
        if on_published is not None:
            on_published(name)
    _write_state(spark, target, run_id, as_of.isoformat(), source, "complete")
    return row_counts(spark, target, run_id)


def refresh_restart(inputs: Inputs, target: str, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Finish an unfinished refresh at ``target`` (or run a full one if none is pending)."""
    return refresh_marts(inputs, target, as_of, months, resume=True)
