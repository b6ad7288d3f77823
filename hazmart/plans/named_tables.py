"""The five reporting tables as named tables of a database, all changed at the end of a run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import BIN_WAREHOUSE_IDS, DEFAULT_MONTHS, LIVE_ORDER_TYPES, LIVE_STATUS, PICK_TRAN_TYPE, resolve_as_of
from hazmart.plans.catalog import product_catalog, supplier_details
from hazmart.plans.inventory import inventory_by_location, quantity_on_hand, storage_locations
from hazmart.plans.refresh import MARTS, PARTITIONS, SORTS
from hazmart.plans.shipping import shipment_report, shipping_details
from hazmart.sources.publish import point_table, version_folder, write_rows
from hazmart.sources.tables import Inputs


def publish_named_tables(inputs: Inputs, database: str, as_of=None, months: int = DEFAULT_MONTHS, tran_type: str = PICK_TRAN_TYPE,
                         order_types: Sequence[int] = LIVE_ORDER_TYPES, warehouse_ids: Sequence[str] = BIN_WAREHOUSE_IDS,
                         status_name: str = LIVE_STATUS) -> DataFrame:
    """Rebuild the five reporting tables in ``database``; returns ``mart``, ``row_count`` and ``column_count`` as read back by name.

    All five are written to new folders first, the shipment report from the files of two others. Only then do the
    named tables change over, one after the other. A run that fails before leaves all of them as they were.
    """
    spark, as_of, folders = inputs.spark, resolve_as_of(as_of), {}

    def written(name: str, rows: DataFrame) -> DataFrame:
        folders[name] = version_folder(spark, database, name)
        write_rows(rows, folders[name], sort_by=[*PARTITIONS.get(name, []), *SORTS[name]])
        return spark.read.parquet(folders[name])

    declared = inputs["hazmat_classification"]
    stock = written("quantity_on_hand", quantity_on_hand(inputs))
    located = written("inventory_by_location", inventory_by_location(stock, declared, storage_locations(inputs, warehouse_ids)))
    shipped = written("shipping_details", shipping_details(inputs, as_of, months, tran_type, order_types))
    written("shipment_report", shipment_report(shipped, located))
    written("supplier_details", supplier_details(product_catalog(inputs), declared, status_name))
    for name, folder in folders.items():
        point_table(spark, database, name, folder)
    tables = {name: spark.table(f"{database}.{name}") for name in MARTS}
    counts = [table.agg(F.lit(name).alias("mart"), F.count("*").alias("row_count"), F.lit(len(table.columns)).alias("column_count"))
              for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)
