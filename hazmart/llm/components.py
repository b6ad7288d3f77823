"""Connected components of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazmart.llm.tables import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id that links reach) of every id in ``links`` (``a``, ``b``).

    Works in rounds: every id hands the smallest id around it on to its larger
    neighbours, then to its smaller ones. The number of rounds grows with the
    logarithm of the ids, and each round is a grouped minimum and a join that can
    split an id with very many links. Each round is cut off by a checkpoint.
    """
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = large.where("a != b").distinct()
        around = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(around, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).where("a != b")
        edges = checkpointed(small.unionByName(around.withColumnRenamed("_least", "b")).distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    inner = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return inner.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and a checksum that changes with any of them."""
    low = F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31))
    return tuple(edges.agg(F.count("*"), F.sum(low)).first())
