"""The quality classifier on labels that it has not seen, and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hazmart.llm import cotraining


def test_held_out_accuracy(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    seen = F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(3)) > 0
    model = cotraining.train(documents, labels.where(seen))
    rows = cotraining.score(documents, model).join(labels.where(~seen).select("doc_id", F.col("quality").alias("label")), "doc_id").collect()
    good = [r.kept for r in rows if r.label == 1]
    bad = [not r.kept for r in rows if r.label == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) > 0.85, (sum(good) / len(good), sum(bad) / len(bad))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "s", "en"), (3, "a", "s", "en"), (4, "ab cd " * 9, None, "en"), (4, "ab cd " * 9, None, "en"), (5, " \n", "é", "")]
    documents = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id int, text string, source string, lang string, quality double")
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 0), (4, 0, 1), (9, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        got = cotraining.score(documents, cotraining.train(documents, known)).collect()
        assert sorted(r.doc_id for r in got) == [1, 2, 3, 4, 4, 5]
        assert all(0 <= r.quality <= 1 for r in got) and not any(r.kept for r in got if r.doc_id in (1, 2, 5))
    empty = documents.limit(0)
    assert cotraining.score(empty, cotraining.train(empty, labels)).count() == 0
