"""Domain-neutral DataFrame operators used by the reporting jobs.

Each operator is a composition of built-in DataFrame operations, written so
that no single key, group or driver call has to hold an unbounded amount of
data: hot keys are handled by partial aggregation, adaptive skew-join
splitting, or explicit salting where a window would otherwise put a whole
group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_members(df: DataFrame, members: DataFrame, on: str, member_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``members[member_key]`` (an ``IN (subquery)`` test).

    A semi join never multiplies rows, so repeated member keys need no
    de-duplication. Keeping the key side a plain shuffle matters at scale:
    adaptive execution splits a hot key of ``df`` across tasks only when both
    join inputs are shuffle stages, and it still turns the join into a
    broadcast when the measured key side is small.
    """
    member_key = member_key or on
    keys = members.select(F.col(member_key).alias(on)).where(F.col(on).isNotNull())
    return df.join(keys, on=on, how="left_semi").select(*df.columns)


def drop_members(df: DataFrame, members: DataFrame, on: str, member_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value does not occur in ``members[member_key]`` (hot keys split as above)."""
    member_key = member_key or on
    keys = members.select(F.col(member_key).alias(on)).where(F.col(on).isNotNull())
    return df.join(keys, on=on, how="left_anti").select(*df.columns)


def collapse_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL keys form groups), each column its own maximum.

    Columns are reduced independently, so a result row may combine values of
    different source rows; the value is NULL only when every value is NULL.
    """
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def sum_or_null(col: str | Column) -> Column:
    """SUM that skips NULLs and is NULL when every value is NULL (Spark's default)."""
    return F.sum(col)


def rank_top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                         rank_col: str, salt_buckets: int = 64) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties kept.

    rank = 1 + number of rows in the same group with a strictly greater
    value; rows with a NULL value are left out. The group's k-th largest
    value (counting repeats) is found from the top ``k`` rows of each of
    ``salt_buckets`` hash slices of the group, so even a group holding most
    rows is sorted by many tasks, never one. Every row at or above that value
    is kept; their ranks come from a per-group table of at most ``k`` distinct
    values.
    """
    group_cols = list(group_cols)
    rows = df.where(F.col(value_col).isNotNull())
    salted = rows.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salt_buckets)))
    per_slice = Window.partitionBy(*group_cols, "_slice").orderBy(F.col(value_col).desc())
    candidates = salted.withColumn("_pos", F.row_number().over(per_slice)).where(F.col("_pos") <= k)
    if group_cols:
        per_group = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
        threshold = (candidates.withColumn("_pos", F.row_number().over(per_group))
                     .where(F.col("_pos") <= k)
                     .groupBy(*group_cols).agg(F.min(value_col).alias("_threshold")))
        kept = rows.join(threshold, on=group_cols, how="inner").where(F.col(value_col) >= F.col("_threshold"))
        kept = kept.drop("_threshold")
    else:
        # Global ranking: the k-th largest value is one scalar.
        top = candidates.orderBy(F.col(value_col).desc()).limit(k).agg(F.min(value_col)).first()[0]
        if top is None:
            return rows.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
        kept = rows.where(F.col(value_col) >= F.lit(top))
    counts = kept.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()) if group_cols \
        else Window.orderBy(F.col(value_col).desc())
    ranks = counts.withColumn(
        rank_col,
        (F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int"),
    ).drop("_n")
    return kept.join(ranks, on=[*group_cols, value_col], how="inner")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it from there.

    This cuts the lineage of a result that several later stages read: they
    scan the written files instead of recomputing the plan, and a lost
    executor costs a re-read, not a recomputation. Without a checkpoint
    folder the result is kept in executor memory and disk instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()



# Rows above which one key of a join counts as hot. At most (rows / threshold)
# keys can be hot, so the hot-key set broadcast by ``join_per_key`` stays
# below about a million keys even for a trillion-row input.
HOT_KEY_ROWS_SETTING = "hazmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000


def hot_key_rows(spark) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Keys whose row count exceeds :func:`hot_key_rows`, flagged for :func:`join_per_key`."""
    threshold = hot_key_rows(counts.sparkSession)
    return (counts.where((F.col(count_col) > threshold) & F.col(key).isNotNull())
            .select(key, F.lit(True).alias("_hot")))


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner", buckets: int = 32,
                 hot: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` to a table holding one row per ``key``, splitting hot keys across tasks.

    A per-key table built by an aggregate is already partitioned on the key,
    so adaptive execution cannot split a hot key of ``rows`` in this join.
    Keys holding more than :func:`hot_key_rows` rows are salted instead: their
    rows spread over ``buckets`` salt values and their one per-key row is
    copied to each. Other keys join unsalted. NULL keys never match, as in a
    plain equi-join. ``hot`` (from :func:`hot_keys`) saves counting the rows
    again when the per-key table already carries each key's row count.
    """
    if hot is None:
        hot = hot_keys(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), key, "_n")
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(buckets)))
    left = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.coalesce(salt, F.lit(0).cast("bigint"))).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint")))
    right = per_key.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.explode(F.coalesce(copies, F.array(F.lit(0).cast("bigint"))))).drop("_hot")
    return left.join(right, [key, "_salt"], how).drop("_salt")


def with_group_total(df: DataFrame, key: str, value_col: str, total_col: str, buckets: int = 32) -> DataFrame:
    """Add the sum of ``value_col`` over all rows sharing ``key``.

    Computed as a grouped sum (partially aggregated before its shuffle)
    joined back with :func:`join_per_key`, not as a window, so a key holding
    a large share of rows is never sorted or joined in one task; the row
    counts that find hot keys come from the same aggregation. Rows with a
    NULL key get a NULL total.
    """
    totals = df.groupBy(key).agg(F.sum(value_col).alias(total_col), F.count(F.lit(1)).alias("_rows"))
    hot = hot_keys(totals, key, "_rows")
    return join_per_key(df, totals.drop("_rows"), key, "left", buckets, hot=hot)
