"""Data-quality audits of the raw tables that feed the reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazmart.functions.scalars import (
    DEFAULT_MONTHS,
    PICK_TRAN_TYPE,
    in_trailing_window,
    month_start,
    parse_int64,
    resolve_as_of,
)
from hazmart.operators.relational import keep_members
from hazmart.plans.classification import HAZARD_ATTRIBUTES
from hazmart.sources.schemas import HAZMAT_CLASSIFICATION


def profile_conflicts(classification: DataFrame) -> DataFrame:
    """Per product and hazard attribute with two or more distinct declared values.

    The ten attributes are unpivoted into (product, attribute, value) rows so
    one grouped aggregation with partial pre-aggregation counts them all.
    Decimal attributes keep their numeric value for the maximum and their
    two-decimal text (``12.50``) for distinctness and display.
    """
    types = {f.name: f.dataType for f in HAZMAT_CLASSIFICATION.fields}
    entries = []
    for name in HAZARD_ATTRIBUTES:
        is_decimal = isinstance(types[name], T.DecimalType)
        entries.append(F.struct(
            F.lit(name).alias("attribute"),
            (F.col(name).cast("string")).alias("text"),
            (F.col(name) if is_decimal else F.lit(None).cast(types["haz_weight"])).alias("number"),
        ))
    long = classification.select("product_id", F.explode(F.array(*entries)).alias("e")).select(
        "product_id", "e.attribute", "e.text", "e.number")
    per_attribute = long.where(F.col("text").isNotNull()).groupBy("product_id", "attribute").agg(
        F.countDistinct("text").alias("distinct_values"),
        F.max("text").alias("max_text"),
        F.max("number").alias("max_number"),
    )
    return per_attribute.where(F.col("distinct_values") >= 2).select(
        "product_id", "attribute", "distinct_values",
        F.coalesce(F.col("max_number").cast("string"), F.col("max_text")).alias("max_value"))


def classification_gaps(classification: DataFrame) -> DataFrame:
    """Hazardous products with attributes that no declaration of theirs ever fills."""
    missing = [F.when(F.max(a).isNull(), F.lit(a)) for a in HAZARD_ATTRIBUTES]
    per_product = classification.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.filter(F.array(*missing), lambda x: x.isNotNull()).alias("null_attributes"))
    return per_product.where(F.size("null_attributes") > 0)


def store_order_parse_audit(orders: DataFrame) -> DataFrame:
    """Orders by outcome of converting the store order number to a 64-bit integer."""
    number = F.col("store_order_number")
    outcome = (F.when(number.isNull(), "null")
               .when(parse_int64(number).isNotNull(), "parsed")
               .otherwise("unparsed"))
    return orders.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("orders"))


def duplicate_pick_audit(tran_log: DataFrame) -> DataFrame:
    """Size of repeated delivery in the transaction log, as one row.

    Whole-row copies collapse in the first (map-side combined) aggregation,
    so even a single row repeated a huge number of times costs one group.
    """
    copies = tran_log.groupBy(*tran_log.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = copies.groupBy("tran_log_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    totals = per_id.agg(
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("rows") > 1, F.lit(1))).alias("repeated_ids"),
    )
    return totals.select(
        F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
        F.coalesce("distinct_rows", F.lit(0).cast("bigint")).alias("distinct_rows"),
        "distinct_ids", "repeated_ids",
        (F.coalesce("total_rows", F.lit(0).cast("bigint"))
         - F.coalesce("distinct_rows", F.lit(0).cast("bigint"))).alias("repeated_rows"))


_MICROS_PER_HOUR = 3_600_000_000


def late_pick_audit(tran_log: DataFrame, classification: DataFrame, as_of=None, months: int = DEFAULT_MONTHS,
                    late_after_hours: int = 24, lateness_days: int = 21) -> DataFrame:
    """How late hazardous picks of the trailing window were logged, per warehouse and month.

    Each log id counts once. ``late_picks`` were logged more than
    ``late_after_hours`` after they started; ``beyond_lateness`` more than
    ``lateness_days`` after, which is the delay the streaming jobs' watermarks
    allow: a non-zero count means those jobs would have dropped picks.
    """
    as_of = resolve_as_of(as_of)
    picks = tran_log.where((F.col("tran_type") == PICK_TRAN_TYPE)
                           & in_trailing_window(F.col("started_at"), as_of, months))
    picks = keep_members(picks, classification, "item_number", "product_id")
    lag = F.expr("timestampdiff(MICROSECOND, started_at, logged_at)")
    ids = picks.select("tran_log_id", "warehouse_id", "started_at", "logged_at").distinct().select(
        "warehouse_id", month_start(F.col("started_at")).alias("month_start"), lag.alias("lag"))
    per_month = ids.groupBy("warehouse_id", "month_start").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count(F.when(F.col("lag") > F.lit(late_after_hours * _MICROS_PER_HOUR), F.lit(1))).alias("late_picks"),
        F.count(F.when(F.col("lag") > F.lit(lateness_days * 24 * _MICROS_PER_HOUR), F.lit(1))).alias(
            "beyond_lateness"),
        F.max("lag").alias("max_lag"))
    return per_month.select(
        "warehouse_id", "month_start", "picks", "late_picks", "beyond_lateness",
        (F.col("max_lag").cast("double") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lag_hours"),
        (F.col("late_picks").cast("double") / F.col("picks").cast("double")).alias("late_share"))
