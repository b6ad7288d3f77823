"""An upsert table for streaming aggregates kept in update mode.

Plain Parquet has no MERGE, so each micro-batch's changed rows are written as
their own slice ``_batches/batch_id=<n>``. The write overwrites that slice
only, so a batch replayed after a restart replaces its own earlier attempt
instead of adding to it. Readers see, per key, the row of the latest batch,
found with a grouped ``max_by`` that partially aggregates before the
shuffle. :func:`compact` folds the slices into a snapshot when they pile up.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(target: str):
    """A ``foreachBatch`` function that writes each batch as its own idempotent slice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(target, "_batches", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)

    return write


def read_upserts(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The current table: for every key, the row of the latest batch that changed it.

    ``schema`` is the row schema; an upsert table with no batches yet reads
    as an empty table of that schema. NULL key values form their own keys.
    With ``before`` it is the table as it was when that batch began.
    """
    slices_schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        slices = spark.read.schema(slices_schema).parquet(os.path.join(target, "_batches"))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        slices = slices.where(F.col("batch_id") < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = slices.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*schema.fieldNames())


def compact(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType, snapshot: str) -> str:
    """Write the current table as one snapshot folder (for readers that want no merge step)."""
    read_upserts(spark, target, keys, schema).write.mode("overwrite").parquet(snapshot)
    return snapshot
