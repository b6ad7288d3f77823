"""Reading the text tables, and cutting long lineages on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazmart.sources.storage import shared_folder


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run inside remove their shuffle files when they end, not when the session happens to collect garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def with_row_numbers(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row, ``_row``; written once to a new shared folder, so that every read has the same numbers."""
    folder = f"{shared_folder(df.sparkSession, 'rows')}/numbered"
    with shuffles_removed(df.sparkSession):
        df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later stages read the files, so a lost executor costs a re-read, and the
    shuffles that led to them are removed. Spark removes the files once the DataFrame is no longer used, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession, "lineage"))
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()


#: Bits of the filter in :func:`of_ids`, 8 MB at most, in maps of ``MAP_BITS``.
MOST_BITS, MAP_BITS = 1 << 26, 1 << 15


def of_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, without a shuffle of all other rows.

    Every task gets a bitmap of hashed ids, which removes most other rows where they are read. Only the rest is shuffled.
    The last join is an inner one to distinct ids, because Spark moves a semi join ahead of the bitmap, and then shuffles all rows.
    """
    ids = ids.select("id").distinct()
    size = min(MOST_BITS, max(MAP_BITS, 1 << (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(size))
    number, bit = F.floor(place / MAP_BITS).cast("int"), (place % MAP_BITS).cast("int")
    maps = ids.groupBy(number.alias("_map")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumns({"_map": number, "_bit": bit}).join(F.broadcast(maps), "_map")
    likely = placed.where(F.floor(byte / F.pow(F.lit(2), F.col("_bit") % 8)) % 2 == 1)
    return likely.select(*rows.columns).join(ids, "id").select(*rows.columns)


#: Keys that hold more than this share of all rows are joined without a shuffle; there can be at most ``MOST_HOT_KEYS``.
MOST_HOT_KEYS = 20_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back; smaller than a checkpoint, and read by column."""
    path = f"{shared_folder(df.sparkSession, name)}/rows"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_by_count(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` to a table with one row per key, whose column ``count`` says how many of the rows have the key.

    A key with more than one in ``MOST_HOT_KEYS`` of all rows would fill a task of its own. There are at most
    ``MOST_HOT_KEYS`` such keys, whatever the size of the tables, so they are broadcast. All other rows are shuffled.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * MOST_HOT_KEYS > total
    often = rows.join(F.broadcast(per_key.where(hot)), keys)
    seldom = rows.join(F.broadcast(per_key.where(hot).select(*keys)), keys, "left_anti")
    return often.unionByName(seldom.join(per_key.where(~hot), keys))
