"""Change-feed jobs against SQL statements of their results, and merge behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import changes
from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.merge import KeyedTable
from mirrorkit.operators.sinks import Target
from mirrorkit.plans import change_jobs
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (change_jobs.change_log_dedupe, changes.CHANGE_LOG_DEDUPE_SQL),
    (change_jobs.apply_change_log, changes.APPLY_CHANGE_LOG_SQL),
    (change_jobs.apply_order_changes, changes.APPLY_ORDER_CHANGES_SQL),
    (change_jobs.snapshot_as_of, changes.SNAPSHOT_AS_OF_SQL),
    (change_jobs.late_change_report, changes.LATE_CHANGE_REPORT_SQL),
    (change_jobs.incremental_sync_since, change_jobs.INCREMENTAL_SYNC_SINCE_SQL),
    (change_jobs.replica_repair_merge, change_jobs.REPLICA_REPAIR_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_change_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_rows(path, sql))


def test_merge_twice_changes_nothing(spark):
    target = Target.create(spark, "merge_twice")
    copy = KeyedTable(target, "t", "k", buckets=4)
    copy.create(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "k long, v string"))
    ups = spark.createDataFrame([(2, "B"), (4, "d")], "k long, v string")
    dels = spark.createDataFrame([(3,)], "k long")
    copy.merge(upserts=ups, deletes=dels)
    first = sorted(tuple(r) for r in copy.read().collect())
    copy.merge(upserts=ups, deletes=dels)
    second = sorted(tuple(r) for r in copy.read().collect())
    assert first == second == [(1, "a"), (2, "B"), (4, "d")]


def test_merge_drops_emptied_bucket(spark):
    target = Target.create(spark, "merge_empty")
    copy = KeyedTable(target, "t", "k", buckets=2)
    copy.create(spark.createDataFrame([(i, str(i)) for i in range(6)], "k long, v string"))
    copy.merge(deletes=spark.createDataFrame([(i,) for i in range(6)], "k long"))
    assert copy.read().count() == 0


def test_incremental_rerun_selects_nothing(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_order.parquet")
    target = Target.create(spark, "incr_rerun")
    store = change_jobs.WatermarkStore(target)
    copy = KeyedTable(target, "shop_order", "order_id")
    copy.create(orders.where(F.col("date_upd") <= F.lit("2024-10-01").cast("timestamp_ntz")))
    store.save("shop_order", "2024-10-01 00:00:00")
    first = change_jobs.sync_increment(orders, copy, store, "shop_order", "date_upd")
    assert first > 0
    assert store.load("shop_order") == str(orders.agg(F.max("date_upd")).first()[0])
    assert change_jobs.sync_increment(orders, copy, store, "shop_order", "date_upd") == 0


def test_repair_then_in_sync(spark, sf001):
    src = spark.read.parquet(f"{sf001}/shopper.parquet")
    repaired = change_jobs.replica_repair_merge(spark, sf001)
    row = sync_report(src, repaired, "shopper").first()
    assert row["in_sync"] and row["target_rows"] == src.count()


@pytest.mark.parametrize("compact_between", [False, True])
def test_delta_mode_reads_like_rewrites(spark, compact_between):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(40)], "k long, v string")
    steps = [
        (spark.createDataFrame([(1, "a"), (50, "new")], "k long, v string"),
         spark.createDataFrame([(2,), (3,)], "k long")),
        (spark.createDataFrame([(1, "b"), (2, "back")], "k long, v string"),
         spark.createDataFrame([(50,), (7,)], "k long")),
    ]
    results = []
    for deltas in (False, True):
        copy = KeyedTable(Target.create(spark, "delta_mode"), "t", "k", buckets=4, deltas=deltas)
        copy.create(rows)
        for i, (ups, dels) in enumerate(steps):
            copy.merge(upserts=ups, deletes=dels)
            if deltas and compact_between and i == 0:
                copy.compact()
        results.append(sorted(tuple(r) for r in copy.read().collect()))
        if deltas:
            copy.compact()
            assert sorted(tuple(r) for r in copy.read().collect()) == results[0]
    assert results[0] == results[1]
    assert (1, "b") in results[0] and (2, "back") in results[0] and (3, "v3") not in results[0]


def test_delta_mode_compacts_on_its_own(spark, monkeypatch):
    from mirrorkit.operators import merge

    monkeypatch.setattr(merge, "COMPACT_SHARE", 0.05)
    rows = spark.createDataFrame([(i, "x") for i in range(100)], "k long, v string")
    copy = KeyedTable(Target.create(spark, "delta_auto"), "t", "k", buckets=2, deltas=True)
    copy.create(rows)
    first_delta = copy._delta_name()
    copy.merge(upserts=spark.createDataFrame([(i, "y") for i in range(10)], "k long, v string"))
    assert copy._delta_name() != first_delta
    assert sorted(r[1] for r in copy.read().collect()).count("y") == 10
