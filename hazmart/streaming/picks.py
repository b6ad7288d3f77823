"""Continuous versions of the pick reports, fed by the transaction log as a stream.

Every job takes a streaming DataFrame with the log's declared schema (a
folder of files, a message bus, anything Spark can read as a stream) and
writes to an exactly-once sink with a checkpoint, so a restarted query
neither loses nor repeats rows.

Rows are logged up to 20 days after they start, and may come later still. The
log copy, the shipping rows and the order totals take every row whenever it
comes: each micro-batch is compared with what its months already hold (see
``appended``), inside the batch, where joins are planned from measured sizes.

Only the hourly counts need a watermark, as an hour is published once and for
good. It trails the latest start seen by ``lateness`` (21 days by default).
Watermarks need a zone-aware timestamp, so the hour of the zone-free
``started_at`` is carried as ``event_hour`` beside the zone-free values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hazmart.functions.scalars import DEFAULT_MONTHS, LIVE_ORDER_TYPES, PICK_TRAN_TYPE, resolve_as_of
from hazmart.operators.relational import keep_members
from hazmart.plans.shipping import SHIPPING_COLUMNS, matched_picks, pick_line_projection, window_picks
from hazmart.sources.schemas import TRAN_LOG
from hazmart.sources.tables import Inputs
from hazmart.streaming.appended import append_new
from hazmart.streaming.upsert import batch_writer, read_upserts

DEFAULT_LATENESS = "21 days"


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """The transaction log as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(TRAN_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_hour(ts) -> F.Column:
    """The zone-free hour of a zone-free timestamp (no time-zone conversion)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _each_batch(log: DataFrame, name: str, checkpoint: str, write) -> StreamingQuery:
    return log.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write).start()


def pick_dedupe_stream(log: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep a de-duplicated copy of the log in an appended table: one delivery of each id, all columns unchanged."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.select(*TRAN_LOG.fieldNames()), batch_id, target, ["tran_log_id"], "started_at")

    return _each_batch(log, "pick_dedupe", checkpoint, write)


def shipping_details_stream(log: DataFrame, inputs: Inputs, target: str, checkpoint: str, as_of=None,
                            months: int = DEFAULT_MONTHS) -> StreamingQuery:
    """Append hazardous pick details for a fixed run date as log rows arrive; equal rows stand once."""
    as_of = resolve_as_of(as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        picks = keep_members(window_picks(batch, as_of, months), inputs["hazmat_classification"], "item_number", "product_id")
        rows = matched_picks(picks, inputs).select(*pick_line_projection([F.col("item_number").alias("hazmat_product_id")]))
        append_new(rows, batch_id, target, SHIPPING_COLUMNS, "started_at")

    return _each_batch(log, "shipping_details", checkpoint, write)


def hourly_hazmat_picks_stream(log: DataFrame, classification: DataFrame, target: str, checkpoint: str,
                               lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Hazardous pick lines and quantity per warehouse and hour of ``started_at``.

    Append mode emits each hour once the watermark has passed its end, i.e.
    once no late row can change it any more.
    """
    timed = log.withColumn("event_hour", start_hour("started_at").cast("timestamp")).withWatermark("event_hour", lateness)
    picks = timed.where(F.col("tran_type") == PICK_TRAN_TYPE)
    picks = keep_members(picks, classification, "item_number", "product_id")
    picks = picks.dropDuplicates(["tran_log_id", "event_hour"]).withColumn("window_start", start_hour("started_at"))
    hourly = picks.groupBy("warehouse_id", "event_hour", "window_start").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tran_qty").alias("qty"))
    out = hourly.select("warehouse_id", "window_start", "lines", "qty")
    return (out.writeStream.queryName("hourly_hazmat_picks").outputMode("append")
            .option("checkpointLocation", checkpoint).format("parquet").start(target))


ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("total_qty", T.LongType()),
])


def order_totals_stream(log: DataFrame, inputs: Inputs, target: str, checkpoint: str,
                        order_types: Sequence[int] = LIVE_ORDER_TYPES) -> StreamingQuery:
    """Running hazardous lines and quantity per live order, upserted as rows arrive.

    Each batch keeps its new picks under ``target/_picks`` and adds their sums to
    the totals of the orders that they touch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        live_orders = (inputs["warehouse_order"].where(F.col("type_id").isin(list(order_types)))
                       .select(F.col("order_number").alias("control_number")))
        picks = keep_members(batch.where(F.col("tran_type") == PICK_TRAN_TYPE), inputs["hazmat_classification"],
                             "item_number", "product_id")
        picks = keep_members(picks, live_orders, "control_number")
        new = append_new(picks.select("tran_log_id", "started_at", F.col("control_number").alias("order_number"), "tran_qty"),
                         batch_id, f"{target}/_picks", ["tran_log_id"], "started_at")
        added = new.groupBy("order_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("tran_qty").alias("total_qty"))
        before = read_upserts(batch.sparkSession, target, ["order_number"], ORDER_TOTALS_SCHEMA, before=batch_id)
        totals = before.join(added.select("order_number"), "order_number", "left_semi").unionByName(added)
        batch_writer(target)(totals.groupBy("order_number").agg(
            F.sum("lines").alias("lines"), F.sum("total_qty").alias("total_qty")), batch_id)

    return _each_batch(log, "order_totals", checkpoint, write)
