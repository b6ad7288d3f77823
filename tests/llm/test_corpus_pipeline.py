"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from hazmart.llm import mixing


def text(name: str, words: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (2, text("c")), (3, text("d")), (3, text("e")), (4, text("b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert Counter(r.text for r in kept) == Counter(text(x) for x in "abcde")


def test_mix_takes_every_row_by_itself(spark):
    rows = [(i, text(f"x{i}"), "one") for i in (None, None, 5, 5, 5, 6)]
    rows = [(i, f"{t} {n}", s) for n, (i, t, s) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    own = docs.selectExpr("cast(substring_index(text, ' ', -1) as long) as doc_id", "text", "source")
    count = lambda df: mixing.mixed_documents(df).count()
    assert count(docs) == count(own) > 0
    assert mixing.mixed_documents(docs).where("doc_id is null").count() > 0


def test_no_secret_stays_whatever_its_id(spark):
    # Credentials made up for the test.
    rows = [(None, "token=abcdef1 a", 15), (None, "b token=abcdef2", 15), (3, "clean", 5), (3, "x token=zzzzzz3 y", 17), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.without_secrets(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, "[secret] a"), (None, "b [secret]"), (3, "clean"), (3, "x [secret] y"), (3, None)])


def test_whole_pipeline(spark, sf001, scratch):
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() > 100
    assert tokens.where("size(ids) = 0").count() == 0
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
