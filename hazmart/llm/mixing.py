"""Mixing sources to target sizes by entropy balancing.

Every source gets a target number of words. Each document then gets a rate, the
number of copies to take on average. Among all rates between 0 and ``MOST`` that
meet every target, entropy balancing takes those closest to equal rates. They
have the form ``MOST * s(c + t * size)``, with the logistic curve ``s``, a fixed
start ``c`` and one tilt ``t`` per source, which Newton's method finds: each step
is one grouped sum over counts of (source, size), however many documents there are.

Rates become whole copies: the whole part of a rate is taken, and documents in the
order of a hashed number against the rest of their rate get one copy more, until the
source's target is met. The last of them gives only the words still missing.
All of it is DataFrame operations, and equal inputs give equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazmart.llm.tables import checkpointed, read_table, with_row_numbers

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix, as a share of all words.
SHARE = 1.5
#: No document is taken more often than this.
MOST = 2
#: A source meets its target when the rates miss it by less than this share; the copies then close the gap.
TOLERANCE = 1e-6
MOST_STEPS = 60
#: Classes of the order in which documents of a source get one more copy.
CLASSES = 1 << 16


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII blanks; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source of ``sizes`` (``source``, ``size``).

    Targets share ``share`` of all words by weight, but stop at ``MOST`` times the
    source's words; the excess goes to the others by weight until none is above.
    That is one level of words per weight: sources are sorted by the level at which
    they fill up, and the level is the first at which the rest can take what is left.
    Works on one row per source.
    """
    names = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = names.withColumn("_n", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_n") % len(weights) + 1).cast("int")).cast("double")
    rows = ranked.select("source", "source_size", weight.alias("weight"), (F.lit(float(MOST)) * F.col("source_size")).alias("most"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = rows.withColumns({"_level": left / F.sum("weight").over(onward), "_k": F.row_number().over(filling)})
    fits = F.when(F.col("_level") * F.col("weight") <= F.col("most"), F.struct("_k", "_level"))
    level = F.min(fits).over(everything)["_level"]
    return levels.withColumn("_common", level).select(
        "source", "source_size",
        F.when(F.col("_common").isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("_common"))).alias("target"))


def _curve(tilt: Column, start: Column, size: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(start + tilt * size)))


def source_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source``, ``start``, ``unit`` and ``tilt``: with them a document's rate is ``MOST * s(start + tilt * size / unit)``.

    The start gives every document the same rate, that of a quarter less than the
    target's; the tilt then raises the rates of longer documents. Sources whose
    target is all they can give, or nothing, need no tilt and are not in the result.

    Newton's steps are kept between bounds that the sign of the error moves, so
    they always converge.
    """
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    open_sources = targets.where((F.col("target") > 0) & (F.col("target") < MOST * F.col("source_size") * (1 - 1e-12)))
    share = F.col("target") / (MOST * F.col("source_size"))
    counts = checkpointed(counts.join(
        open_sources.select(F.col("source").alias("_s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"))
    begin = counts.groupBy("source").agg(
        F.first("target").alias("target"), (F.first("source_size") / F.sum("n")).alias("unit"),
        F.first(F.log(share * 0.75 / (1 - share * 0.75))).alias("start"))
    tilts = checkpointed(begin.select(
        "source", "unit", "start", F.lit(0.0).alias("tilt"), F.lit(0.0).alias("low"), F.lit(float("inf")).alias("high"),
        F.lit(float("inf")).alias("miss")))
    for _ in range(MOST_STEPS):
        each = counts.join(tilts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        size = F.col("size") / F.col("unit")
        curve = _curve(F.col("tilt"), F.col("start"), size)
        sums = each.groupBy("source").agg(
            *[F.first(c).alias(c) for c in ("unit", "start", "tilt", "low", "high", "target")],
            F.sum(F.col("n") * F.col("size") * MOST * curve).alias("words"),
            F.sum(F.col("n") * F.col("size") * MOST * size * curve * (1 - curve)).alias("slope"))
        miss = F.col("words") - F.col("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - miss / F.col("slope")
        inside = F.when(F.col("high") == float("inf"), F.col("low") * 2 + 1).otherwise((F.col("low") + F.col("high")) / 2)
        moved = sums.withColumns({"low": low, "high": high, "miss": F.abs(miss) / F.col("target")}).withColumn("_step", step)
        nearer = (F.col("_step") > F.col("low")) & (F.col("_step") < F.least("high", F.col("low") * 4 + 4))
        tilts = checkpointed(moved.select(
            "source", "unit", "start",
            F.when(F.col("miss") <= TOLERANCE, F.col("tilt")).when(nearer, F.col("_step")).otherwise(inside).alias("tilt"),
            "low", "high", "miss"))
        if not (tilts.agg(F.max("miss")).first()[0] or 0) > TOLERANCE:
            break
    return tilts.select("source", "unit", "start", "tilt")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate`` and ``taken`` (words) of every document.

    Null texts count as empty, a null source is a source of its own, and repeated rows are documents of their own.
    """
    sizes = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = checkpointed(source_targets(sizes, weights, share))
    tilts = source_tilts(sizes, targets)
    plan = targets.join(tilts.withColumnRenamed("source", "_t"), F.col("source").eqNullSafe(F.col("_t")), "left").drop("_t")
    plan = plan.withColumnRenamed("source", "_s")
    fixed = F.when(F.col("target") > 0, F.lit(float(MOST))).otherwise(F.lit(0.0))
    rate = F.coalesce(MOST * _curve(F.col("tilt"), F.col("start"), F.col("size") / F.col("unit")), fixed)
    rated = sizes.join(plan, F.col("source").eqNullSafe(F.col("_s"))).withColumn("rate", rate)
    # The smaller a document's hashed number is against the rest of its rate, the earlier it gets one copy more.
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / float(1 << 30)
    place = (chance - (F.col("rate") - F.floor("rate")) + 1) / 2
    placed = rated.select(
        "doc_id", "source", "size", "source_size", "target", "rate", F.floor("rate").alias("_whole"), place.alias("_place"),
        F.least(F.floor(place * CLASSES), F.lit(CLASSES - 1)).alias("_class"),
        F.when((F.floor("rate") < MOST) & (F.col("rate") > 0), F.col("size")).otherwise(0).alias("_more"))
    classes = placed.groupBy("source", "_class").agg(
        F.first("target").alias("_target"), F.sum(F.col("_whole") * F.col("size")).alias("_sure"), F.sum("_more").alias("_words"))
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.round("_target").cast("long") - F.sum("_sure").over(by_source) - F.coalesce(F.sum("_words").over(earlier), F.lit(0))
    bounds = classes.select(F.col("source").alias("_s"), F.col("_class").alias("_c"), "_words", missing.alias("_missing"))
    joined = placed.join(bounds, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")))
    # Only the class in which the target is met needs an order within.
    within = (F.col("_missing") > 0) & (F.col("_missing") < F.col("_words"))
    plain = joined.where(~within).withColumn("_extra", F.when(F.col("_missing") > 0, F.col("_more")).otherwise(0))
    order = Window.partitionBy("source", "_class").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = joined.where(within).withColumn("_extra", F.greatest(F.lit(0), F.least(
        F.col("_more"), F.col("_missing") - F.coalesce(F.sum("_more").over(order), F.lit(0)))))
    return plain.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        (F.col("_whole") * F.col("size") + F.col("_extra")).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``documents`` in the mix: each row as often as its words were taken, to the nearest whole copy. Ids may repeat or be null."""
    rows = with_row_numbers(documents)
    copies = mix(rows.withColumn("doc_id", F.col("_row")), weights, share).where("taken > 0").select(
        F.col("doc_id").alias("_row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    taken = rows.join(copies.where("_copies > 0"), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    return mix(read_table(spark, location, "documents"))
