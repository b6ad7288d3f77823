"""An append-only table fed by micro-batches, in which every row stands once.

However late a row arrives, it is added unless the table already has it: each
batch is compared with the rows of the months that it touches, so no watermark
decides what may still come and no state grows with the stream. A batch writes a
slice of its own, split by month. Replayed after a restart, it replaces that slice
and is compared only with the batches before it, so it adds nothing twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MONTH, _BATCH = "_month", "batch_id"


def _slices(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(_BATCH, T.LongType()), T.StructField(_MONTH, T.DateType())])
    try:
        return spark.read.schema(full).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_appended(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The table's rows; empty before the first batch."""
    return _slices(spark, target, schema).select(*schema.fieldNames())


def append_new(batch: DataFrame, batch_id: int, target: str, keys: Sequence[str], time_column: str) -> DataFrame:
    """Adds the rows of ``batch`` whose ``keys`` are not in the table yet, and returns them as written.

    Copies of a row must agree in ``time_column``, whose month says where to look for them. NULL keys equal each other.
    """
    spark, schema = batch.sparkSession, batch.schema
    fresh = batch.withColumn(_MONTH, F.trunc(time_column, "month"))
    months = [r[0] for r in fresh.select(_MONTH).distinct().collect()]  # so that only their folders are read
    earlier = _slices(spark, target, schema).where((F.col(_BATCH) < batch_id) & F.col(_MONTH).isin(months))
    rest = [c for c in fresh.columns if c not in keys]
    seen = earlier.select(*keys, F.lit(None).cast(fresh.select(*rest).schema).alias("_rest"), F.lit(True).alias("_seen"))
    both = fresh.select(*keys, F.struct(*rest).alias("_rest"), F.lit(False).alias("_seen")).unionByName(seen)
    new = both.groupBy(*keys).agg(F.max("_seen").alias("_seen"), F.first("_rest").alias("_rest")).where("not _seen")
    new = new.select(*keys, "_rest.*").select(*fresh.columns).hint("rebalance", _MONTH)
    path = os.path.join(target, f"{_BATCH}={batch_id}")
    new.write.mode("overwrite").partitionBy(_MONTH).parquet(path)
    return _slices(spark, target, schema).where(F.col(_BATCH) == batch_id).select(*schema.fieldNames())
