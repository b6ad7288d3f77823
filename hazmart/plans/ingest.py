"""Ingest check of the twelve raw tables before a refresh."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.sources.schemas import INPUT_SCHEMAS
from hazmart.sources.tables import Inputs


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row: all rows, distinct whole rows (NULLs equal) and rows with a NULL first column.

    Copies of a row collapse in the map-side part of the first aggregation,
    so a table dominated by one repeated row still spreads its work.
    """
    first = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    stats = copies.agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(first).isNull(), F.col("_n"))).alias("null_first_column"))
    zero = F.lit(0).cast("bigint")
    return stats.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("row_count").cast("bigint"), zero).alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.coalesce(F.col("null_first_column").cast("bigint"), zero).alias("null_first_column"))


def ingest_validate_inputs(inputs: Inputs, register: bool = True) -> DataFrame:
    """Validate every input against its declared schema and report per-table counts.

    A table with a missing column or a different type raises
    :class:`~hazmart.sources.tables.SchemaMismatchError` naming it, before
    any data is read. With ``register`` the validated tables become
    temporary views for the refresh.
    """
    frames = {table: inputs[table] for table in INPUT_SCHEMAS}
    if register:
        inputs.register()
    profiles = [table_profile(df, table) for table, df in frames.items()]
    return functools.reduce(DataFrame.unionByName, profiles)
