"""Hot keys: a third of the log on one product and one order, with skew splitting forced.

The skewed copy is derived from the real tables with Spark; the log is
written as eight files, since a hot partition is split along map outputs
and a single-file log has only one. Broadcast joins are switched off and the
skew thresholds lowered, so the joins run as sort-merge joins whose hot
partitions adaptive execution splits; results must still equal the SQL
statements.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F
from hazmart.plans import statements
from hazmart.plans.shipping import shipping_details
from hazmart.sources.schemas import TABLE_SCHEMAS
from hazmart.sources.tables import Inputs

AS_OF = dt.date(2025, 6, 15)

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "hazmart.hotKeyRows": "500",
}


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    hot_product = spark.read.parquet(f"{sf001}/hazmat_classification.parquet").agg(F.min("product_id")).first()[0]
    hot_order = spark.read.parquet(f"{sf001}/warehouse_order.parquet").where(F.col("type_id") == 38).agg(
        F.min("order_number")).first()[0]
    for table in TABLE_SCHEMAS:
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        if table == "tran_log":
            hot = F.pmod(F.col("tran_log_id"), F.lit(3)) == 0
            df = (df.withColumn("item_number", F.when(hot, F.lit(hot_product)).otherwise(F.col("item_number")))
                  .withColumn("control_number", F.when(hot, F.lit(hot_order)).otherwise(F.col("control_number")))
                  .repartition(8, "tran_log_id"))
        df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.fixture()
def forced_skew_splits(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _skew_joins(df) -> int:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert "isFinalPlan=true" in out.getvalue()
    return out.getvalue().count("skew=true")


def test_hot_keys_are_split_across_tasks(spark, skewed, forced_skew_splits):
    # Both the hot product (semi join) and the hot order (order join) are split.
    assert _skew_joins(shipping_details(Inputs(spark, skewed), AS_OF)) >= 2
