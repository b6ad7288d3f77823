"""Multinomial naive Bayes over sparse string features, as joins and grouped sums.

Training counts (feature, label) pairs with partial aggregation; scoring
joins each row's features with those counts. The model is a table of at
most (distinct features x labels) rows, and every step is a distributed
join or aggregation, so neither training rows nor scored rows pass through
the driver. Only the label totals (one row per label) and the vocabulary
size are collected.

score(label) = log P(label) + sum over features f of log((c(f, label) + a) / (n(label) + a V))

where c counts training occurrences, n(label) is the feature total of the
label and V the vocabulary size. Pairs never seen contribute log(a / (n + a V)),
so only seen pairs need a join; the rest is a per-label constant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train(rows: DataFrame, features: str, label: str) -> tuple[DataFrame, DataFrame, int]:
    """Fit on rows with a non-NULL label: (pair counts, label totals, vocabulary size)."""
    labelled = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), features)
    pairs = labelled.select("label", F.explode(features).alias("feature")).groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("c"))
    totals = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("docs"),
                                           F.sum(F.size(features)).alias("tokens"))
    vocabulary = pairs.select("feature").distinct().count()
    return pairs, totals, vocabulary


def suggest(rows: DataFrame, keys: Sequence[str], features: str, model: tuple[DataFrame, DataFrame, int],
            alpha: float = 1.0) -> DataFrame:
    """Per row key: the most likely label and its posterior probability among the candidates.

    Candidates are the labels seen with at least one of the row's features;
    a row sharing no feature with the training data gets no suggestion. Of
    equally likely labels, the last in order is suggested.
    """
    pairs, totals, vocabulary = model
    label_rows = totals.collect()
    docs = sum(r["docs"] for r in label_rows)
    if docs == 0:
        return rows.select(*keys, F.lit(None).cast("string").alias("suggestion"),
                           F.lit(None).cast("double").alias("confidence")).limit(0)
    constants = totals.select(
        "label",
        (F.log(F.col("docs") / F.lit(float(docs)))).alias("log_prior"),
        (F.lit(math.log(alpha)) - F.log(F.col("tokens") + F.lit(alpha * vocabulary))).alias("log_unseen"))
    sized = rows.select(*keys, features, F.size(features).alias("n_features"))
    matched = (sized.select(*keys, F.explode(features).alias("feature"))
               .join(pairs, "feature", "inner")
               .groupBy(*keys, "label")
               .agg(F.sum(F.log(F.col("c") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("seen")))
    scored = (matched.join(sized.select(*keys, "n_features"), list(keys), "inner")
              .join(F.broadcast(constants), "label", "inner")
              .withColumn("score", F.col("log_prior") + F.col("n_features") * F.col("log_unseen") + F.col("seen")))
    best = scored.groupBy(*keys).agg(
        F.max_by("label", F.struct("score", "label")).alias("suggestion"),
        F.max("score").alias("_best"),
        F.collect_list("score").alias("_scores"))
    total = F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_best")))
    return best.select(*keys, "suggestion", (F.lit(1.0) / total).alias("confidence"))
