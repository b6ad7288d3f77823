"""Hazard classes suggested from the wording of safety sheets, to find dangerous goods that nobody declared.

A sheet is described by its words and pairs of neighbouring words, in any language; each Chinese
character is a word. How often the sheets of each class use a word gives every sheet a probability per class. A product may
have several sheets, some of them filed under it by mistake. So each sheet is taken to be
misfiled with probability ``MISFILED``, which keeps one foreign sheet from outvoting the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.operators.relational import join_per_key, materialize
from hazmart.sources.tables import Inputs

MISFILED = 0.05
#: Sheets that a class is taken to have in addition, worded like the average sheet.
SMOOTHING = 2.0
#: One product in so many is kept out of learning, to measure the suggestions.
HELD_OUT = 5
_WORD = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def sheet_words(text: F.Column) -> F.Column:
    """The distinct words of a text and its pairs of neighbouring words, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())
    return F.array_distinct(F.concat(words, pairs))


def word_counts(sheets: DataFrame) -> DataFrame:
    """One row per ``word`` of the learning ``sheets`` (``label``, ``words``): its ``share`` of all, and per label the sheets with it and in all.

    A last entry without a label stands for the word itself.
    """
    pairs = sheets.select("label", F.explode("words").alias("word")).groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = sheets.groupBy("label").agg(F.count(F.lit(1)).alias("sheets"))
    each = join_per_key(pairs, totals, "label").groupBy("word").agg(
        F.sum("n").alias("uses"), F.collect_list(F.struct("label", "n", "sheets")).alias("labels"))
    no_label = F.struct(F.lit(None).cast("string").alias("label"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("sheets"))
    return each.select("word", (F.col("uses") / sheets.agg(F.count(F.lit(1))).scalar()).alias("share"),
                       F.concat("labels", F.array(no_label)).alias("labels"))


def sheet_votes(sheets: DataFrame, counts: DataFrame) -> DataFrame:
    """``product_id``, ``label`` and ``vote`` of each sheet (``sheet_id``, ``product_id``, ``words``) for the labels that share a word with it."""
    words = sheets.select("sheet_id", "product_id", F.explode("words").alias("word"))
    met = join_per_key(words, counts, "word").select("sheet_id", "product_id", "share", F.explode("labels").alias("x"))
    seen = F.log(F.col("x.n") / F.col("share") + SMOOTHING) - F.log(F.lit(SMOOTHING))
    labels = met.groupBy("sheet_id", "product_id", F.col("x.label").alias("label")).agg(
        F.sum(seen).alias("seen"), F.max("x.sheets").alias("sheets"), F.count(F.lit(1)).alias("known"))
    each = labels.groupBy("sheet_id", "product_id").agg(F.max("known").alias("known"), F.collect_list(F.struct("label", "seen", "sheets")).alias("labels"))
    score = lambda x: F.log(x["sheets"]) + x["seen"] + F.col("known") * (F.log(F.lit(SMOOTHING)) - F.log(x["sheets"] + SMOOTHING))
    scored = each.select("product_id", F.transform(F.filter("labels", lambda x: x["label"].isNotNull()),
                                                   lambda x: F.struct(score(x).alias("score"), x["label"].alias("label"))).alias("labels"))
    return shares(scored, "product_id").select("product_id", "label", F.log1p(F.col("share") * ((1 - MISFILED) / MISFILED)).alias("vote"))


def shares(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``label`` and ``share`` of each of the row's ``labels`` (``score``, ``label``): the scores as probabilities that add up to 1."""
    best = F.array_max("labels")["score"]
    total = F.aggregate("labels", F.lit(0.0), lambda done, x: done + F.exp(x["score"] - F.col("_best")))
    each = rows.withColumn("_best", best).withColumn("_total", total).select(key, "_best", "_total", F.explode("labels").alias("x"))
    return each.select(key, "x.label", (F.exp(F.col("x.score") - F.col("_best")) / F.col("_total")).alias("share"))


def hazard_class_from_sheets(inputs: Inputs) -> DataFrame:
    """A suggested hazard class, with its probability, for each product that has a safety sheet but no declared class.

    Products with a declared class teach the wording, but for one in ``HELD_OUT``, which get a suggestion too. Where
    no word of a product's sheets is known, it is the most frequent class.
    """
    label = F.trim("hazard_class")
    declared = inputs["hazmat_classification"].where(label != "").select("product_id", label.alias("label")).distinct()
    texts = inputs["safety_sheet"].where(F.col("product_id").isNotNull() & (F.trim("sheet_text") != ""))
    sheets = materialize(texts.select("sheet_id", "product_id", sheet_words(F.col("sheet_text")).alias("words")))
    held_out = F.col("product_id") % HELD_OUT == 0
    learning = materialize(sheets.where(~held_out).join(declared, "product_id").select("label", "words"))
    known = declared.select("product_id").distinct().withColumn("_declared", F.lit(True))
    products = sheets.select("product_id").distinct().join(known, "product_id", "left").where(F.col("_declared").isNull() | held_out)
    products = products.select("product_id", F.col("_declared").isNotNull().alias("held_out"))
    votes = sheet_votes(sheets.join(products, "product_id", "left_semi"), word_counts(learning)).groupBy("product_id", "label").agg(F.sum("vote").alias("score"))
    suggested = shares(votes.groupBy("product_id").agg(F.collect_list(F.struct("score", "label")).alias("labels")), "product_id").groupBy("product_id").agg(
        F.max(F.struct("share", "label")).alias("best"))
    sizes = learning.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("all"))
    return products.join(suggested, "product_id", "left").select(
        "product_id", "held_out", F.coalesce("best.label", usual.select("most.label").scalar()).alias("suggested_class"),
        F.coalesce("best.share", usual.select(F.col("most.n") / F.col("all")).scalar()).alias("confidence"))
