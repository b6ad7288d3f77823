"""Session settings for running the reporting jobs at warehouse-network scale.

The jobs are plain DataFrame plans; these settings let Spark's adaptive
execution size and re-plan them from measured statistics:

* adaptive execution re-plans at every shuffle, coalescing small partitions
  and converting a join to a broadcast when the measured side is small;
* skew-join handling splits a hot partition (one product can hold a tenth of
  the transaction log, one order or warehouse a third of a table) across
  tasks instead of leaving it to one, even where the split costs one more
  shuffle for the operator after the join (only when skew is measured);
* shuffle partitions start high and are coalesced to ``advisory`` size, so
  the same settings serve a small test set and a full history;
* streaming state lives in RocksDB, so per-order and per-profile state is
  bounded by disk, not executor heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "hazmart", master: str | None = None, shuffle_partitions: int = 2000,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`SCALE_SETTINGS`; ``shuffle_partitions`` is the starting count AQE coalesces."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**SCALE_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
