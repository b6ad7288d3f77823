"""Steps whose results are kept leave no shuffle files behind, and rows are chosen by id before they are shuffled."""

from __future__ import annotations

import glob
import os
import time

from hazmart.llm.tables import checkpointed, of_ids, stored


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*")}


def test_kept_results_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(1_000_000).repartition(4, "id")
    assert checkpointed(rows).count() == stored(rows, "numbers").count() == 1_000_000
    own = lambda: {path for path in shuffle_files(spark) - before if os.path.getsize(path) > 100_000}
    until = time.time() + 20
    while own() and time.time() < until:
        time.sleep(0.2)
    assert not own()


def test_rows_of_ids_are_found_before_the_shuffle(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "cast(id as string) as text").unionByName(spark.createDataFrame([(40, "again")], "id long, text string"))
    ids = spark.createDataFrame([(i,) for i in (None, 0, 7, 40, 40, 19_999, -3)], "id long")
    found = of_ids(rows, ids)
    assert sorted((r.id, r.text) for r in found.collect()) == [(0, "0"), (40, "40"), (40, "again"), (19_999, "19999")]
    assert of_ids(rows, ids.limit(0)).count() == 0


def test_ids_are_joined_after_the_bitmap(spark):
    found = of_ids(spark.range(100).selectExpr("id", "'text' as text"), spark.range(8, 13))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert ["_map" in line for line in joins[:2]] == [False, True]  # the outer join comes last
