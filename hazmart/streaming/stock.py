"""The quantity table kept from a stream of stock changes.

The newest change of every stock record is kept under ``_records`` of the table. When a batch
brings a newer one, the record's old values are taken out of the sums and its new values added.
Changes that arrive late, after a newer one of their record, change nothing. A batch is compared with
the kept records by one shuffle of those that it touches, so its cost grows with its rows and a scan of what is kept.

Each batch writes its signed sums as a slice of its own; the table is the sum of all slices. A
batch replayed after a restart is compared only with the batches before it, and replaces its slices.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hazmart.operators.relational import keep_members
from hazmart.plans.inventory import QUANTITIES, STOCK_KEY, with_nets, with_owner_and_price, with_values
from hazmart.sources.schemas import INVENTORY_QUANTITY, STOCK_CHANGE
from hazmart.sources.tables import Inputs

#: Sums of a group: its records, and for each quantity its sum and how many records state it (a sum of none is NULL).
_MEASURES = ("records", *QUANTITIES, *[f"{q}_stated" for q in QUANTITIES])


def read_change_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stock changes as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(STOCK_CHANGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


#: A record as of its newest change, and what it ``replaced``. Both are NULL where the record doesn't count.
_KEPT = T.StructType([T.StructField("stock_id", T.LongType()), T.StructField("change_id", T.LongType()),
                      T.StructField("record", INVENTORY_QUANTITY), T.StructField("replaced", INVENTORY_QUANTITY),
                      T.StructField("batch_id", T.LongType())])


def signed_records(changes: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Stock records with ``sign``: -1 for values that no longer hold after a batch, 1 for new ones. Only positive stock counts."""
    spark, folder = changes.sparkSession, os.path.join(target, "_records")
    counts = (F.col("change_type") != "delete") & (F.col("qty_in_warehouse") > 0)
    record = F.when(counts, F.struct(*INVENTORY_QUANTITY.fieldNames()))
    new = changes.select("stock_id", "change_id", record.alias("record"), F.lit(True).alias("new"))
    try:
        kept = spark.read.schema(_KEPT).parquet(folder).where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        kept = spark.createDataFrame([], _KEPT)
    before = keep_members(kept.select("stock_id", "change_id", "record", F.lit(False).alias("new")), changes, "stock_id")
    earlier = F.when(~F.col("new"), F.col("change_id"))
    newest = new.unionByName(before).groupBy("stock_id").agg(
        F.max("change_id").alias("change_id"), F.max_by("record", "change_id").alias("record"),
        F.max(earlier).alias("_earlier"), F.max_by("record", earlier).alias("replaced"))
    newest = newest.where(F.col("_earlier").isNull() | (F.col("change_id") > F.col("_earlier"))).drop("_earlier")
    path = os.path.join(folder, f"batch_id={batch_id}")
    newest.write.mode("overwrite").parquet(path)
    moved = spark.read.schema(newest.schema).parquet(path).where(~F.col("record").eqNullSafe(F.col("replaced")))
    both = F.array(F.struct(F.col("replaced").alias("r"), F.lit(-1).cast("long").alias("sign")),
                   F.struct(F.col("record").alias("r"), F.lit(1).cast("long").alias("sign")))
    return moved.select(F.inline(both)).where("r is not null").select("r.*", "sign")


def _slice_sums(records: DataFrame, inputs: Inputs) -> DataFrame:
    """The signed sums per stock key. All joins are against fixed tables, so what was added once is taken out alike."""
    stated = [F.sum(F.when(F.col(q).isNotNull(), F.col("sign"))).alias(f"{q}_stated") for q in QUANTITIES]
    moved = keep_members(records, inputs["hazmat_classification"], "product_id").groupBy("product_id", "warehouse_id", "owner_id").agg(
        F.sum("sign").alias("records"), *[F.sum(F.col(q) * F.col("sign")).alias(q) for q in QUANTITIES], *stated)
    return with_owner_and_price(moved, inputs).groupBy(*STOCK_KEY).agg(*[F.sum(m).alias(m) for m in _MEASURES])


def stock_from_changes(changes: DataFrame, inputs: Inputs, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the quantity table at ``target`` current as stock changes arrive; read it with :func:`read_quantities`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _slice_sums(signed_records(batch, batch_id, target), inputs).write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return (changes.writeStream.queryName("stock_from_changes")
            .option("checkpointLocation", checkpoint).foreachBatch(write).start())


def read_quantities(spark: SparkSession, target: str) -> DataFrame:
    """The quantity table as of the last batch: groups that still have a record in stock."""
    sums_of = {"unit_wholesale": T.DecimalType(12, 2), "product_id": T.LongType(), "owner_supplier_id": T.LongType()}
    schema = T.StructType([T.StructField(k, sums_of.get(k, T.StringType())) for k in STOCK_KEY]
                          + [T.StructField(m, T.LongType()) for m in _MEASURES])
    try:
        slices = spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        slices = spark.createDataFrame([], schema)
    sums = slices.groupBy(*STOCK_KEY).agg(*[F.sum(m).alias(m) for m in _MEASURES]).where("records > 0")
    return with_values(with_nets(sums.select(*STOCK_KEY, *[F.when(F.col(f"{q}_stated") > 0, F.col(q)).alias(q) for q in QUANTITIES])))
