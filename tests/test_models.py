"""Held-out accuracy of the hazard-class suggestions, and the forecast against a direct fit."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hazmart import jobs
from hazmart.operators import naive_bayes
from hazmart.plans import imputation
from hazmart.plans.shipping import shipping_with_warehouse
from hazmart.sources.tables import Inputs

AS_OF = dt.date(2025, 6, 15)


def _held_out_accuracy(spark, location, label):
    inputs = Inputs(spark, location)
    rows = imputation.declaration_features(inputs["hazmat_classification"], inputs["catalog_product"])
    rows = imputation.model_features(rows, label)
    rows = rows.where(F.col(label).isNotNull()).withColumn("_test", F.pmod(F.xxhash64("row_id"), F.lit(5)) == 0)
    train = rows.withColumn(label, F.when(~F.col("_test"), F.col(label)))
    model = naive_bayes.train(train, "model_features", label)
    test = rows.where("_test")
    truth = {r["row_id"]: r[label] for r in test.select("row_id", label).collect()}
    got = {r["row_id"]: r["suggestion"]
           for r in naive_bayes.suggest(test, ["row_id"], "model_features", model).collect()}
    majority = Counter(r[label] for r in train.where(F.col(label).isNotNull()).select(label).collect()).most_common(1)
    accuracy = sum(got.get(k) == v for k, v in truth.items()) / len(truth)
    baseline = sum(v == majority[0][0] for v in truth.values()) / len(truth)
    return accuracy, baseline


def test_hazard_class_suggestions_beat_the_majority_class_on_held_out_rows(spark, sf001):
    accuracy, baseline = _held_out_accuracy(spark, sf001, "class_label")
    assert accuracy >= 0.65 and accuracy > baseline + 0.2


def test_un_number_suggestions_beat_the_majority_class_on_held_out_rows(spark, sf001):
    # Within a hazard class the UN numbers of these tables spread evenly over
    # unrelated attributes, so the attainable accuracy is near the class mode's.
    accuracy, baseline = _held_out_accuracy(spark, sf001, "un_label")
    assert accuracy >= 0.35 and accuracy > baseline + 0.2


def test_imputation_covers_every_declaration_with_a_gap(spark, odd):
    out = jobs.hazard_class_imputation(spark, odd)
    assert out.columns == list(imputation.IMPUTATION_COLUMNS)
    rows = out.collect()
    assert rows and all(r["hazard_class"] is None or r["un_number"] is None or
                        not r["hazard_class"].strip() or not r["un_number"].strip() for r in rows)
    assert all(r["hazard_class_confidence"] is None or 0 < r["hazard_class_confidence"] <= 1 for r in rows)


def test_forecast_matches_a_least_squares_fit_of_the_monthly_history(spark, sf001):
    shipping = shipping_with_warehouse(Inputs(spark, sf001), AS_OF).groupBy("warehouse_id", "month_start").agg(
        F.sum("tran_qty").alias("qty")).collect()
    months = [dt.date(2023 + (6 + i) // 12, (6 + i) % 12 + 1, 1) for i in range(23)]
    assert months[0] == dt.date(2023, 7, 1) and months[-1] == dt.date(2025, 5, 1)
    series: dict = {}
    for r in shipping:
        if r["month_start"] in months:
            series.setdefault(r["warehouse_id"], {})[r["month_start"]] = r["qty"] or 0
    forecast = jobs.pick_volume_forecast(spark, sf001, as_of=AS_OF).collect()
    assert len(forecast) == 3 * len(series)
    for r in forecast:
        y = np.array([series[r["warehouse_id"]].get(m, 0) for m in months], dtype=float)
        slope, intercept = np.polyfit(np.arange(23, dtype=float), y, 1)
        step = (r["month_start"].year - 2025) * 12 + r["month_start"].month - 6
        assert abs(r["trend_per_month"] - slope) < 1e-6
        assert abs(r["forecast_qty"] - max(0.0, intercept + slope * (23 + step))) < 1e-6


def test_forecast_does_not_depend_on_the_day_of_the_month(spark, sf001):
    early, late = ({(r["warehouse_id"], r["month_start"]): r["forecast_qty"] for r in jobs.pick_volume_forecast(
        spark, sf001, as_of=dt.date(2025, 6, day)).collect()} for day in (2, 28))
    assert early == late
