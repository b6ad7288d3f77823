"""Past stock, rebuilt from the changes of single stock records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazmart.functions.scalars import DEFAULT_MONTHS, month_start, ntz_literal, resolve_as_of
from hazmart.operators.relational import keep_members
from hazmart.sources.tables import Inputs

_STATE = ("change_type", "product_id", "warehouse_id", "qty_in_warehouse", "qty_available")


def stock_month_ends(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Hazardous stock per warehouse at the end of each of the ``months`` calendar months before that of ``as_of``.

    A record's state is its change with the highest id among those made by then, however late that was
    delivered; it holds until a later month brings a newer one. A record's changes are first reduced to one per month,
    so the window over a record sees at most ``months`` rows, and its state is repeated only for the months it holds.
    """
    this_month = resolve_as_of(as_of).replace(day=1)
    first, last = F.add_months(F.lit(this_month), -months), F.add_months(F.lit(this_month), -1)
    changes = inputs["stock_change"].where(F.col("changed_at") < ntz_literal(this_month))
    month = F.greatest(first, month_start(F.col("changed_at")))
    monthly = changes.groupBy("stock_id", month.alias("month_start")).agg(
        F.max("change_id").alias("change_id"), F.max_by(F.struct(*_STATE), "change_id").alias("state"))
    by_month = Window.partitionBy("stock_id").orderBy("month_start")
    newest = F.max("change_id").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = monthly.withColumn("_newest", newest).where("change_id = _newest").withColumn(
        "_until", F.coalesce(F.add_months(F.lead("month_start").over(by_month), -1), last))
    states = states.select("month_start", "_until", "state.*").where((F.col("change_type") != "delete") & (F.col("qty_in_warehouse") > 0))
    states = keep_members(states, inputs["hazmat_classification"], "product_id")
    held = states.withColumn("month_start", F.explode(F.sequence("month_start", "_until", F.expr("interval 1 month"))))
    products = held.groupBy("warehouse_id", "month_start", "product_id").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(q).alias(q) for q in ("qty_in_warehouse", "qty_available")])
    return products.groupBy("warehouse_id", "month_start").agg(
        F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in ("records", "qty_in_warehouse", "qty_available")])
