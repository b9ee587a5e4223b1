"""Results that must not depend on the process, the session's settings or how files are laid out."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mirrorkit.operators import compare
from mirrorkit.operators.merge import KeyedTable
from mirrorkit.operators.sinks import Target
from mirrorkit.operators.watermarks import WatermarkStore
from mirrorkit.plans.change_jobs import sync_increment
from mirrorkit.sources.dumps import insert_statements


def test_reopened_table_keeps_merges_past_compaction(spark):
    target = Target.create(spark, "reopened")
    KeyedTable(target, "t", "k", buckets=2, deltas=True).create(spark.range(20).selectExpr("id as k", "'old' as v"))
    for start in (0, 5, 10, 30):  # each merge is large enough to be compacted
        copy = KeyedTable.open(target, "t", "k")
        copy.merge(upserts=spark.range(start, start + 5).selectExpr("id as k", f"'new{start}' as v"))
    rows = {r["k"]: r["v"] for r in KeyedTable.open(target, "t", "k").read().collect()}
    assert rows == {k: f"new{k // 5 * 5}" if k < 15 else "old" for k in range(20)} | {k: "new30" for k in range(30, 35)}


def test_only_touched_buckets_are_read(spark):
    target = Target.create(spark, "buckets")
    for name, deltas in (("plain", False), ("delta", True)):
        copy = KeyedTable(target, name, "k", buckets=16, deltas=deltas)
        copy.create(spark.range(1000).selectExpr("id as k", "'old' as v"))
        copy.merge(upserts=spark.createDataFrame([(5, "new")], "k long, v string"))
        near = KeyedTable.open(target, name, "k").stored_near(spark.createDataFrame([(5,), (2000,)], "k long"))
        rows = {r["k"]: r["v"] for r in near.collect()}
        assert rows[5] == "new" and len(rows) < 300
        assert {f.split("_key_bucket=")[1].split("/")[0] for f in near.inputFiles()} < {str(b) for b in range(16)}
        assert copy.stored_near(spark.createDataFrame([], "k long")).isEmpty()


def test_sample_does_not_depend_on_files(spark):
    rows = spark.range(20_000).withColumn("v", F.col("id") % 7)
    target = rows.where("id % 5 != 0")
    first, second = (compare.sampled_replica_check(rows.repartition(n), target, 0.05).first() for n in (1, 7))
    assert first == second and 800 < first["sampled_rows"] < 1200


def test_interval_covers_in_95_of_100_cases():
    for n, p in ((110, 0.01), (110, 0.09), (40, 0.5)):
        covered = sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(n + 1)
                      if compare.exact_interval(k, n)[0] <= p <= compare.exact_interval(k, n)[1])
        assert covered >= 0.95


def test_increment_without_times_leaves_the_mark(spark):
    target = Target.create(spark, "marks")
    copy, store = KeyedTable(target, "t", "k", buckets=1), WatermarkStore(target)
    rows = spark.createDataFrame([(1, None)], "k long, at timestamp_ntz")
    copy.create(rows.limit(0))
    assert sync_increment(rows, copy, store, "t", "at") == 1 and store.load("t") is None
    store.save("t", "2024-01-01 00:00:00")
    store.save("t", "2024-01-02 00:00:00")
    assert store.load("t") == "2024-01-02 00:00:00"


def test_insert_cut_off_in_the_table_name_is_incomplete(spark):
    lines = ["INSERT INTO `addr", "INSERT INTO `other` VALUES (1);", "INSERT INTO `address` VALUES (1);"]
    got = insert_statements(spark.createDataFrame([(x,) for x in lines], "line string"), "address").collect()
    assert sorted((r.line, r.complete) for r in got) == [(lines[0], False), (lines[2], True)]
