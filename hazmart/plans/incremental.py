"""Keep the published shipping table current between full refreshes.

Each run takes the run date ``as_of`` and a log cutoff ``logged_until``. Its result equals ``shipping_details``
computed in full over every row logged up to the cutoff. Only these log rows are looked at again:

* rows logged since the previous run, and older ones that start after the previous run date;
* rows whose order, bin, warehouse or product has changed since then. Every run keeps a fingerprint per key
  of these tables, and compares it with the previous one.

All shipping rows of these log ids are replaced. Only the months that they fall in are written anew; the
others keep their files. A small state table says which version holds each month, and is replaced last, so a
stopped run leaves the table as it was, and the next run starts from there. Rows that have left the window are
skipped when the table is read. A run date earlier than the previous one leads to a full rebuild.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazmart.functions.scalars import DEFAULT_MONTHS, LIVE_ORDER_TYPES, in_trailing_window, month_start, ntz_literal, resolve_as_of
from hazmart.operators.relational import materialize
from hazmart.plans.shipping import SHIPPING_COLUMNS, shipping_details, window_picks
from hazmart.sources.publish import publish, read_published
from hazmart.sources.tables import Inputs

_STATE_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("months", T.LongType()),
    T.StructField("mark", T.TimestampNTZType()),
    T.StructField("held_in", T.MapType(T.DateType(), T.LongType())),
])
_PRINT = "_print"


def _state(inputs: Inputs, target: str):
    try:
        return read_published(inputs.spark, target, "_state").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_table(inputs: Inputs, target: str) -> DataFrame | None:
    """The shipping table as the last finished run left it; None before the first."""
    state = _state(inputs, target)
    return None if state is None else _read(inputs, target, state)


def _read(inputs: Inputs, target: str, state) -> DataFrame:
    versions = sorted(set(state["held_in"].values())) or [state["version"]]
    parts = [read_published(inputs.spark, target, f"v={version}", list(SHIPPING_COLUMNS)).where(
        F.col("month_start").isin([month for month, held in state["held_in"].items() if held == version])) for version in versions]
    return reduce(DataFrame.unionByName, parts).where(in_trailing_window(F.col("started_at"), state["as_of"], state["months"]))


def lookup_prints(inputs: Inputs) -> dict[str, DataFrame]:
    """For each table that picks are matched with: its join keys, named as in the log, and a fingerprint of the rows of each key."""
    orders = inputs["warehouse_order"].where(F.col("type_id").isin(list(LIVE_ORDER_TYPES))).withColumnRenamed("order_number", "control_number")
    tables = {
        "orders": (["control_number"], orders.select("control_number", "order_id", "store_order_number")),
        "bins": (["warehouse_id", "location_id"], inputs["bin_location"].select("warehouse_id", "location_id", "hu_indicator")),
        "sites": (["warehouse_id"], inputs["warehouse_site"].select("warehouse_id", "city")),
        "products": (["item_number"], inputs["hazmat_classification"].select(F.col("product_id").alias("item_number")).distinct()),
    }
    # Sums of hashes, as decimals, can't overflow, and don't depend on the order of rows.
    return {name: rows.dropna(subset=keys).groupBy(*keys).agg(F.sum(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns])
                                                                     .cast("decimal(20,0)")).alias(_PRINT)) for name, (keys, rows) in tables.items()}


def _changed_keys(before: DataFrame, now: DataFrame) -> DataFrame:
    """Keys that only one side has, or that have different fingerprints."""
    keys = [c for c in now.columns if c != _PRINT]
    once = before.unionByName(now).groupBy(*keys, _PRINT).agg(F.count(F.lit(1)).alias("_sides")).where("_sides = 1")
    return once.select(*keys).distinct()


def _rows_to_renew(inputs: Inputs, log: DataFrame, target: str, state, as_of: dt.date, months: int, prints: dict[str, DataFrame]) -> DataFrame:
    """Log rows of the window whose shipping rows may have changed since ``state``."""
    picks = window_picks(log, as_of, months)
    since_mark = F.col("logged_at") >= ntz_literal(state["mark"]) if state["mark"] is not None else F.lit(True)
    parts = [picks.where(since_mark | (F.col("started_at") > ntz_literal(state["as_of"])))]
    for name, now in prints.items():
        changed = materialize(_changed_keys(read_published(inputs.spark, _prints_folder(target, state["version"]), name), now))
        if not changed.isEmpty():
            parts.append(picks.join(changed, changed.columns, "left_semi").select(*picks.columns))
    return materialize(reduce(DataFrame.unionByName, parts))


def _prints_folder(target: str, version: int) -> str:
    return os.path.join(target, "_lookups", f"v={version}")


def shipping_details_incremental(inputs: Inputs, target: str, as_of=None, logged_until: dt.datetime | None = None,
                                 months: int = DEFAULT_MONTHS) -> DataFrame:
    """Run one incremental update of the shipping table at ``target``; returns the new table."""
    spark = inputs.spark
    as_of = resolve_as_of(as_of)
    log = inputs["tran_log"]
    if logged_until is not None:
        log = log.where(F.col("logged_at") <= ntz_literal(logged_until))
    state = _state(inputs, target)
    version = 1 if state is None else state["version"] + 1
    # Written before the tables are used: what changes in the meantime is found by the next run.
    prints = {}
    for name, rows in lookup_prints(inputs).items():
        publish(rows, _prints_folder(target, version), name)
        prints[name] = read_published(spark, _prints_folder(target, version), name)

    held_in: dict[dt.date, int] = {}
    if state is None or state["as_of"] > as_of or state["months"] < months:
        rows = shipping_details(inputs.with_table("tran_log", log), as_of, months)
    else:
        renewed = _rows_to_renew(inputs, log, target, state, as_of, months, prints)
        # At most one row per month of the window.
        touched = [r[0] for r in renewed.select(month_start(F.col("started_at"))).distinct().collect()]
        kept = _read(inputs, target, state).where(F.col("month_start").isin(touched)).join(renewed.select("tran_log_id"), "tran_log_id", "left_anti")
        rows = kept.select(*SHIPPING_COLUMNS).unionByName(shipping_details(inputs.with_table("tran_log", renewed), as_of, months))
        held_in = {month: held for month, held in state["held_in"].items() if month not in touched}
    publish(rows, target, f"v={version}", ["month_start"])
    written = read_published(spark, target, f"v={version}").select("month_start").distinct().collect()
    held_in |= {r["month_start"]: version for r in written}

    mark = logged_until
    if mark is None:
        mark = log.agg(F.max("logged_at")).first()[0]
        if state is not None and state["mark"] is not None and (mark is None or mark < state["mark"]):
            mark = state["mark"]
    publish(spark.createDataFrame([(version, as_of, months, mark, held_in)], _STATE_SCHEMA).coalesce(1), target, "_state")
    return current_table(inputs, target)
