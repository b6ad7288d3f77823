"""Hazard declarations over time: what was known of a product at any date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazmart.functions.scalars import DEFAULT_MONTHS, month_start, resolve_as_of, trailing_window
from hazmart.plans.classification import HAZARD_ATTRIBUTES, PRODUCT_PROFILE_KEYS
from hazmart.plans.shipping import shipping_details
from hazmart.sources.tables import Inputs


def profile_versions(declarations: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Every version of each key's profile, with the period (``valid_from``, ``valid_to``) in which it was valid.

    A profile holds the maximum of each attribute over the declarations known by then. Those made at the
    same time take effect together, and one that changes no attribute starts no version.
    """
    moments = declarations.groupBy(*keys, F.col("declared_at").alias("valid_from")).agg(*[F.max(a).alias(a) for a in attributes])
    by_time = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    profiles = moments.select(*keys, "valid_from", *[F.max(a).over(so_far).alias(a) for a in attributes])
    values = F.struct(*attributes)
    changed = F.lag("valid_from").over(by_time).isNull() | ~values.eqNullSafe(F.lag(values).over(by_time))
    versions = profiles.withColumn("_changed", changed).where("_changed")
    return versions.select(*keys, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *attributes)


def hazard_profile_history(declarations: DataFrame) -> DataFrame:
    """All versions of the product hazard profiles. Those without ``valid_to`` are today's profiles."""
    return profile_versions(declarations, PRODUCT_PROFILE_KEYS, HAZARD_ATTRIBUTES)


def picks_as_declared(inputs: Inputs, as_of=None, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each hazardous pick with the hazard class and UN number declared by its start, and those declared now.

    ``status`` is ``undeclared`` if nothing was declared by then, ``changed`` if class or UN number are
    different now, and else ``same``. A version of a product is repeated for each month of the window
    that it touches, and a pick meets those of its own month. So the picks of one product, however many, are spread
    over the months. The repeated versions are many more rows than Spark expects of them, so they are never broadcast.
    """
    as_of = resolve_as_of(as_of)
    picks = shipping_details(inputs, as_of, months).select("tran_log_id", "item_number", "started_at", "month_start").distinct()
    versions = profile_versions(inputs["hazmat_classification"], ["product_id"], ["hazard_class", "un_number"])
    product = Window.partitionBy("product_id")
    versions = versions.select("*", *[F.max(a).over(product).alias(f"{a}_now") for a in ("hazard_class", "un_number")],
                               F.min("valid_from").over(product).alias("first_declared_at"))
    # The time before the first declaration is a version of its own, without a start.
    start = F.when(F.col("valid_from") == F.col("first_declared_at"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    versions = versions.withColumn("known", F.explode(start))
    versions = versions.select(
        F.col("product_id").alias("item_number"), "known", "first_declared_at", "hazard_class_now", "un_number_now",
        F.when(F.col("known"), F.col("valid_from")).alias("valid_from"),
        F.when(F.col("known"), F.col("valid_to")).otherwise(F.col("first_declared_at")).alias("valid_to"),
        *[F.when(F.col("known"), F.col(a)).alias(f"{a}_then") for a in ("hazard_class", "un_number")])
    first, last = (F.trunc(F.lit(day.date()), "month") for day in trailing_window(as_of, months))
    from_month = F.greatest(first, F.coalesce(month_start(F.col("valid_from")), first))
    to_month = F.least(last, F.coalesce(month_start(F.col("valid_to")), last))
    monthly = versions.where(from_month <= to_month).withColumn(
        "month_start", F.explode(F.sequence(from_month, to_month, F.expr("interval 1 month"))))
    same = F.col("hazard_class_then").eqNullSafe(F.col("hazard_class_now")) & F.col("un_number_then").eqNullSafe(F.col("un_number_now"))
    status = F.when(~F.col("known"), "undeclared").when(same, "same").otherwise("changed")
    in_force = (F.coalesce(F.col("valid_from") <= F.col("started_at"), F.lit(True))
                & F.coalesce(F.col("started_at") < F.col("valid_to"), F.lit(True)))
    return picks.join(monthly.hint("merge"), ["item_number", "month_start"]).where(in_force).select(
        "tran_log_id", "item_number", "started_at", "first_declared_at", "hazard_class_then", "un_number_then",
        "hazard_class_now", "un_number_now", status.alias("status"))
