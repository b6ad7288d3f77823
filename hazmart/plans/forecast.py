"""Forecast of monthly hazardous pick quantity per warehouse.

The history is the complete calendar months of the trailing window (the two
months at its ends are cut off and would bend the trend), summed per warehouse
and month, with months without picks counted as zero (the month
calendar per warehouse is generated, so gaps do not shift the trend).
Warehouses are keyed by id (a warehouse without a city has a NULL label but
its own history). Each warehouse gets an ordinary least-squares line through (month index,
quantity), fitted from five grouped sums, and the line is extended
``horizon`` months past the run date's month, floored at zero. The fit is a
single grouped aggregation over at most (warehouses x months) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.functions.scalars import DEFAULT_MONTHS, minus_months, resolve_as_of
from hazmart.plans.shipping import shipping_with_warehouse
from hazmart.sources.tables import Inputs

FORECAST_COLUMNS: tuple[str, ...] = (
    "warehouse_id", "warehouse_label", "month_start", "forecast_qty", "trend_per_month", "history_months", "mean_monthly_qty",
)


def monthly_history(shipping: DataFrame, first_month, last_month) -> DataFrame:
    """(warehouse_id, warehouse_label, month_start, qty, month_index) for every month, zeros filled."""
    monthly = shipping.groupBy("warehouse_id", "month_start").agg(
        F.coalesce(F.sum("tran_qty"), F.lit(0)).alias("qty"), F.max("warehouse_label").alias("warehouse_label"))
    calendar = (monthly.groupBy("warehouse_id").agg(F.max("warehouse_label").alias("warehouse_label"))
                .withColumn("month_start", F.explode(F.sequence(F.lit(first_month), F.lit(last_month),
                                                                F.expr("INTERVAL 1 MONTH")))))
    filled = calendar.join(monthly.drop("warehouse_label"), ["warehouse_id", "month_start"], "left").withColumn(
        "qty", F.coalesce("qty", F.lit(0)).cast("double"))
    return filled.withColumn("month_index", F.months_between("month_start", F.lit(first_month)).cast("double"))


def pick_volume_forecast(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS, horizon: int = 3) -> DataFrame:
    """Per warehouse, forecast quantity for each of the ``horizon`` months after the run date's month."""
    as_of = resolve_as_of(as_of)
    last_month = minus_months(as_of.replace(day=1), 1)
    first_month = minus_months(last_month, months - 2)
    shipping = shipping_with_warehouse(inputs, as_of, months).where(
        F.col("month_start").between(F.lit(first_month), F.lit(last_month)))
    history = monthly_history(shipping, first_month, last_month)
    fit = history.groupBy("warehouse_id", "warehouse_label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("month_index").alias("sx"), F.sum("qty").alias("sy"),
        F.sum(F.col("month_index") * F.col("qty")).alias("sxy"),
        F.sum(F.col("month_index") * F.col("month_index")).alias("sxx"))
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator) \
        .otherwise(F.lit(0.0))
    lines = fit.select("warehouse_id", "warehouse_label", "n", (F.col("sy") / F.col("n")).alias("mean_monthly_qty"),
                       slope.alias("trend_per_month"), "sx")
    lines = lines.withColumn("intercept",
                             F.col("mean_monthly_qty") - F.col("trend_per_month") * F.col("sx") / F.col("n"))
    steps = F.explode(F.sequence(F.lit(2), F.lit(horizon + 1))).alias("step")
    future = lines.select("*", steps).withColumn(
        "month_start", F.add_months(F.lit(last_month), F.col("step")))
    index = F.months_between("month_start", F.lit(first_month))
    return future.select(
        "warehouse_id", "warehouse_label", "month_start",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("trend_per_month") * index).alias("forecast_qty"),
        "trend_per_month", F.col("n").cast("int").alias("history_months"), "mean_monthly_qty")
