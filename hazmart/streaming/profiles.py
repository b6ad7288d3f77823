"""Product hazard profiles kept current as classification declarations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hazmart.plans.classification import HAZARD_ATTRIBUTES, PRODUCT_PROFILE_KEYS, product_hazard_profile
from hazmart.sources.schemas import HAZMAT_CLASSIFICATION
from hazmart.streaming.upsert import batch_writer, read_upserts

PROFILE_SCHEMA = T.StructType([f for f in HAZMAT_CLASSIFICATION.fields
                               if f.name in PRODUCT_PROFILE_KEYS or f.name in HAZARD_ATTRIBUTES])


def read_classification_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Hazard declarations as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(HAZMAT_CLASSIFICATION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def hazard_profile_stream(declarations: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Upsert every profile a micro-batch changes; attributes are running maxima, so they only rise."""
    profiles = product_hazard_profile(declarations)
    return (profiles.writeStream.queryName("hazard_profiles").outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(target)).start())


def read_profiles(spark: SparkSession, target: str) -> DataFrame:
    """The published profile table: the latest version of every profile."""
    return read_upserts(spark, target, list(PRODUCT_PROFILE_KEYS), PROFILE_SCHEMA).select(
        *PRODUCT_PROFILE_KEYS, *HAZARD_ATTRIBUTES)
