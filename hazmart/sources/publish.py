"""Publishing reporting tables and reading them back.

A published table is a Parquet folder, or a named table if the target is
``catalog:<database>``. Each refresh replaces it in full: the new rows are written
to a folder of their own first, and take the table's place when they are complete. So a failed
write leaves the table as it was. Folders that were replaced stay under ``_replaced`` (of a named
table, under ``_versions``), for readers that still use them, until the owner of the target removes them.
After a table's write has committed, a one-row commit record is written next
to it (``_commits/table=<name>``). A restarted refresh trusts a table only
when its commit record names the same run, so a table whose write was
interrupted is always rewritten in full.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
# The commit folder read back, with the table name recovered from the folder layout.
_COMMIT_LOG_SCHEMA = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("table", T.StringType())])


CATALOG = "catalog:"


def table_path(target: str, name: str) -> str:
    return os.path.join(target, name)


def write_rows(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``.

    An empty result still writes files that carry the schema. With
    ``partition_by`` each value gets its own folder (for example one per
    month), so readers filtering on it skip the other folders. Rows are first
    brought together by value, so the number of files follows the amount of
    data; adaptive execution splits a large value. ``sort_by`` orders the rows
    of each file, which lets readers skip parts of it. A partitioned folder
    also keeps its full schema in ``_schema`` (an empty file, which readers
    of the table skip), so it stays readable when it has no rows.
    """
    rows = df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df
    if sort_by:
        rows = rows.sortWithinPartitions(*(partition_by or []), *sort_by)
    (rows.write.partitionBy(*partition_by) if partition_by else rows.write).parquet(path)
    if partition_by:
        df.limit(0).write.parquet(os.path.join(path, "_schema"))


def _move(spark: SparkSession, source: str, to: str) -> bool:
    """Rename a folder on whatever file system holds it; False if there is none."""
    path, new = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (source, to))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return False
    files.mkdirs(new.getParent())
    if not files.rename(path, new):
        raise OSError(f"could not rename {source} to {to}")
    return True


def publish(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None,
            sort_by: list[str] | None = None) -> None:
    """Replace the table ``name`` under ``target`` with the rows of ``df``, written as in :func:`write_rows`."""
    spark, version = df.sparkSession, f"{name}-{uuid.uuid4().hex}"
    if target.startswith(CATALOG):
        database = target[len(CATALOG):]
        folder = version_folder(spark, database, name)
        write_rows(df, folder, None, [*(partition_by or []), *(sort_by or [])])
        point_table(spark, database, name, folder)
        return
    staged, path, replaced = os.path.join(target, "_staged", version), table_path(target, name), os.path.join(target, "_replaced", version)
    write_rows(df, staged, partition_by, sort_by)
    had_one = _move(spark, path, replaced)
    try:
        _move(spark, staged, path)
    except Exception:
        if had_one:
            _move(spark, replaced, path)
        raise


def version_folder(spark: SparkSession, database: str, name: str) -> str:
    """A new folder for the rows of a named table, beside the tables of its database."""
    return os.path.join(spark.catalog.getDatabase(database).locationUri, "_versions", f"{name}-{uuid.uuid4().hex}")


def point_table(spark: SparkSession, database: str, name: str, folder: str) -> None:
    """Let the named table read ``folder``, in one change of the catalog.

    A table with other columns, or one that keeps its own files, is renamed instead, and a new one created.
    """
    table, schema = f"{database}.{name}", spark.read.parquet(folder).schema
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "EXTERNAL" and spark.table(table).schema == schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_replaced_{uuid.uuid4().hex[:8]}")
    spark.catalog.createTable(table, folder, "parquet", schema)


def read_published(spark: SparkSession, target: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table written by :func:`publish`; ``columns`` restores the column order of a partitioned table."""
    if target.startswith(CATALOG):
        df = spark.table(f"{target[len(CATALOG):]}.{name}")
        return df.select(*columns) if columns else df
    path = table_path(target, name)
    try:
        schema = spark.read.parquet(os.path.join(path, "_schema")).schema
    except AnalysisException:
        schema = None
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def record_commit(spark: SparkSession, target: str, name: str, run_key: str) -> None:
    """Write the commit record of a finished table: its run and the row count read back from its files.

    Counting the written files and writing the record is one Spark job.
    """
    counted = read_published(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
    record = counted.select(F.lit(run_key).alias("run_key"), F.col("row_count").cast("bigint"))
    record.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "_commits", f"table={name}"))


def committed(spark: SparkSession, target: str, run_key: str) -> dict[str, int]:
    """Tables under ``target`` whose last commit belongs to ``run_key``, with their row counts.

    The commit folder holds one row per table, so collecting it is bounded by
    the number of published tables.
    """
    try:
        records = spark.read.schema(_COMMIT_LOG_SCHEMA).parquet(
            os.path.join(target, "_commits"))
    except AnalysisException:
        return {}
    rows = records.filter(F.col("run_key") == run_key).select("table", "row_count").collect()
    return {r["table"]: r["row_count"] for r in rows}
