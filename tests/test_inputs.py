"""Inputs are checked on every read, also when a table changes within one session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hazmart.sources.tables import Inputs, SchemaMismatchError


@pytest.mark.parametrize("change", [lambda df: df.drop("hu_indicator"),
                                    lambda df: df.withColumn("warehouse_id", F.lit(7))])
def test_a_rewritten_table_is_checked_again(spark, sf001, scratch, change):
    path = os.path.join(scratch, "bin_location.parquet")
    bins = spark.read.parquet(os.path.join(sf001, "bin_location.parquet"))
    bins.write.parquet(path)
    assert Inputs(spark, scratch)["bin_location"].columns == bins.columns
    change(bins).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatchError, match="bin_location"):
        Inputs(spark, scratch)["bin_location"]
