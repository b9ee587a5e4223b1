"""Clustered copies skip files; group snapshots hold each table as of one moment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import changes
from mirrorkit.operators.clustering import clustered_copy
from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.sinks import Target
from mirrorkit.plans import change_jobs, copy_jobs


@pytest.mark.parametrize("folder", ["sf001", "sf0001", "odd_dir"])
def test_each_filter_reads_few_files(spark, request, folder):
    path = request.getfixturevalue(folder)
    orders = spark.read.parquet(f"{path}/shop_order.parquet")
    rows = copy_jobs.clustered_orders(spark, path).collect()
    for column in ("shop_id", "date_add"):
        mine = [r for r in rows if r.filter_column == column]
        assert sum(r.matching_rows for r in mine) == orders.count() and {r.files for r in mine} == {16}
        assert sum(r.files_read for r in mine) / len(mine) <= 8
    assert {r.filter_value for r in rows if r.filter_column == "shop_id"} == {str(r[0]) for r in orders.select("shop_id").distinct().collect()}


def test_clustered_rows_stay_the_same(spark, odd_dir):
    orders, target = spark.read.parquet(f"{odd_dir}/shop_order.parquet"), Target.create(spark, "clustered")
    clustered_copy(target, orders, "o", ("shop_id", "date_add"), rows_per_file=10)
    copy = target.read("o")
    assert sync_report(orders, copy, "o").first()["in_sync"]
    sizes = [r["count"] for r in copy.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) - min(sizes) <= 1
    few = orders.limit(3)
    assert clustered_copy(target, few, "few", ("shop_id", "delivery_date")).rows_written == 3
    assert clustered_copy(target, orders.limit(0), "none", ("shop_id", "date_add")).rows_written == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_group_snapshot_equals_each_table_at_the_cut(spark, request, folder):
    path = request.getfixturevalue(folder)
    base, log = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("shopper", "change_log"))
    reach = {r[0]: r[1] for r in log.groupBy("source_table").agg(F.max("commit_ts")).collect()}
    got = change_jobs.consistent_group_snapshot(spark, path)
    cut = min(reach.values())
    assert {r[0] for r in got.select("snapshot_at").distinct().collect()} == {cut}
    mine = got.where("table_name = 'shopper'").withColumnRenamed("row_key", "shopper_id").select(*changes.SHOPPER_COLUMNS)
    assert sync_report(changes.snapshot_as_of(base, log, str(cut)), mine, "shopper").first()["in_sync"]
    orders = got.where("table_name = 'shop_order'").count()
    last = changes.latest_changes(log, "shop_order", str(cut))
    kept = spark.read.parquet(f"{path}/shop_order.parquet").join(last, F.col("order_id") == F.col("row_key"), "left_anti").count()
    assert orders == kept + last.where("op != 'DELETE'").count()


def test_cut_without_records(spark):
    log = spark.createDataFrame([("a", "2024-01-02 00:00:00"), ("a", "2024-01-01 00:00:00")], "source_table string, at string").select(
        "source_table", F.col("at").cast("timestamp_ntz").alias("commit_ts"))
    assert changes.common_cut(log, ["a", "b"]) == "2024-01-02 00:00:00" and changes.common_cut(log, ["b"]) is None
