"""The report functions leave their tables behind, and their parameters change the rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazmart import jobs
from hazmart.sources.publish import publish, read_published

AS_OF = dt.date(2025, 6, 15)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_report_is_built_from_the_published_tables(spark, sf001, scratch):
    one_month = jobs.shipping_details(spark, sf001, AS_OF, scratch, months=1)
    report = jobs.shipment_report(spark, sf001, AS_OF, scratch, reuse=True)
    assert {"quantity_on_hand", "inventory_by_location", "shipping_details", "shipment_report"} <= set(os.listdir(scratch))
    ids = lambda df: {r[0] for r in df.select("tran_log_id").collect()}
    assert ids(report) == ids(one_month) != set()
    assert ids(one_month) < ids(jobs.shipping_details(spark, sf001, AS_OF))


def test_named_tables(spark, sf001, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS reports LOCATION '{scratch}'")
    try:
        for _ in range(2):  # the second run replaces the table
            published = jobs.shipping_details(spark, sf001, AS_OF, "catalog:reports")
        assert _rows(published) == _rows(jobs.shipping_details(spark, sf001, AS_OF))
        assert spark.table("reports.shipping_details").count() == published.count()
    finally:
        spark.sql("DROP DATABASE reports CASCADE")


def test_parameters_choose_the_rows(spark, sf001):
    all_types = jobs.shipping_details(spark, sf001, AS_OF, order_types=None).count()
    one_type = jobs.shipping_details(spark, sf001, AS_OF, order_types=[38]).count()
    assert 0 < one_type < jobs.shipping_details(spark, sf001, AS_OF).count() <= all_types
    assert jobs.shipping_details(spark, sf001, AS_OF, tran_type="no such type").isEmpty()
    assert jobs.supplier_details(spark, sf001, status_name="no such status").isEmpty()
    no_bins = jobs.inventory_by_location(spark, sf001, warehouse_ids=["no such warehouse"])
    assert no_bins.where("location_id is not null").isEmpty() and not no_bins.isEmpty()


def test_one_file_per_month_and_sorted(spark, scratch):
    rows = spark.range(4000).select((F.col("id") % 3).alias("month"), (-F.col("id")).alias("x")).repartition(16)
    publish(rows, scratch, "t", ["month"], ["x"])
    files = [name for m in range(3) for name in os.listdir(f"{scratch}/t/month={m}") if name.endswith(".parquet")]
    assert len(files) == 3
    first = [r[0] for r in spark.read.parquet(f"{scratch}/t/month=1").collect()]
    assert first == sorted(first) and read_published(spark, scratch, "t").count() == 4000


def test_a_second_run_follows_its_run_date(spark, sf001, scratch):
    earlier = jobs.shipment_report(spark, sf001, "2024-01-15", scratch).agg(F.max("started_at")).first()[0]
    later = jobs.shipment_report(spark, sf001, AS_OF, scratch).agg(F.max("started_at")).first()[0]
    assert earlier <= dt.datetime(2024, 1, 15) < later


def test_a_failed_write_leaves_the_table_whole(spark, scratch):
    spark.sql(f"CREATE DATABASE kept LOCATION '{scratch}/kept'")
    rows = spark.range(100).withColumn("month", F.col("id") % 3)
    broken = rows.withColumn("id", F.when(F.col("id") == 99, F.raise_error("stopped").cast("long")).otherwise(F.col("id") + 1))
    try:
        for target in (scratch, "catalog:kept"):
            publish(rows, target, "t", ["month"], ["id"])
            with pytest.raises(Exception, match="stopped"):
                publish(broken, target, "t", ["month"], ["id"])
            assert _rows(read_published(spark, target, "t", ["id", "month"])) == _rows(rows)
            publish(rows.limit(5), target, "t", ["month"], ["id"])
            assert read_published(spark, target, "t").count() == 5
    finally:
        spark.sql("DROP DATABASE kept CASCADE")


def test_named_tables_change_together(spark, sf001, scratch, monkeypatch):
    spark.sql(f"CREATE DATABASE marts LOCATION '{scratch}/marts'")
    spark.range(3).write.saveAsTable("marts.other")
    spark.range(3).write.saveAsTable("marts.supplier_details")  # an older table with other columns
    try:
        counts = {r.mart: r.row_count for r in jobs.publish_named_tables(spark, sf001, "marts", AS_OF).collect()}
        assert counts == {r.mart: r.row_count for r in jobs.refresh_marts(spark, sf001, f"{scratch}/refresh", AS_OF).collect()}
        monkeypatch.setattr("hazmart.plans.named_tables.supplier_details", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.publish_named_tables(spark, sf001, "marts", "2024-01-15")
        assert {name: spark.table(f"marts.{name}").count() for name in counts} == counts and spark.table("marts.other").count() == 3
        monkeypatch.undo()
        fewer = jobs.publish_named_tables(spark, sf001, "marts", AS_OF, months=1, status_name="no such status").collect()
        fewer = {r.mart: (r.row_count, r.column_count) for r in fewer}
        assert fewer["supplier_details"] == (0, len(jobs.supplier_details(spark, sf001).columns))
        assert 0 < fewer["shipping_details"][0] < counts["shipping_details"]
    finally:
        spark.sql("DROP DATABASE marts CASCADE")
