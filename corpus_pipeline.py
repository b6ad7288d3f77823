"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage works on the documents that the stage before it kept, read back from
Parquet, so a stopped run can go on from its last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazmart.llm import bpe, cotraining, mixing, near_documents, secrets
from hazmart.llm.tables import read_table, with_row_numbers
from hazmart.sources.storage import shared_folder


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``."""
    return cotraining.keep_good(docs, cotraining.train(docs, read_table(spark, location, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One row of each group of near-duplicates. Every row is a document of its own, whether its id is null or repeated."""
    rows = with_row_numbers(docs)
    groups = near_documents.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    return rows.join(groups.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with keys, passwords and tokens replaced by a mark."""
    return secrets.redacted(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of words."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """``doc_id`` and token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written to a new shared folder and read back."""
    folder = shared_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
