"""Copy checks against SQL, and estimators against exact answers within their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import compare, sketches
from mirrorkit.plans import check_jobs
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (check_jobs.replica_diff_by_key, compare.REPLICA_DIFF_BY_KEY_SQL),
    (check_jobs.chunk_checksums, compare.CHUNK_CHECKSUMS_SQL),
    (check_jobs.replica_lag, compare.REPLICA_LAG_SQL),
    (check_jobs.table_profile, compare.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_check_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_rows(path, sql))


def test_diff_statuses_on_made_up_rows(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "k long, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c"), (3, "c"), (4, None), (5, "x"),
                                 (2, "b")], "k long, v string")
    got = compare.replica_diff_by_key(src, tgt, "k")
    assert_same_rows(got, [(1, "same", 1), (2, "changed", 2), (3, "duplicated", 2),
                           (4, "same", 1), (5, "extra", 1)])
    missing = compare.replica_diff_by_key(src, tgt.where("k <> 1"), "k").where("k = 1").first()
    assert (missing["status"], missing["replica_rows"]) == ("missing", 0)


def test_range_checksums_see_shifted_nulls_and_copies(spark):
    # Made-up rows: a value moved to its neighbour, one row copied over another, equal rows.
    src = spark.createDataFrame([(1, "a", None), (11, "b", "c"), (12, "b", "c"), (21, "x", "y")],
                                "k long, v string, w string")
    tgt = spark.createDataFrame([(1, None, "a"), (11, "b", "c"), (11, "b", "c"), (21, "x", "y")],
                                "k long, v string, w string")
    assert_same_rows(compare.chunk_checksums(src, tgt, "k", 10),
                     [(1, 1, 1, True), (11, 2, 2, True), (21, 1, 1, False)])


def test_digest_separates_values_and_nested_nulls(spark):
    # Made-up rows, all different although their texts look alike.
    df = spark.sql("""SELECT * FROM VALUES
        ('a', 'bc', array('x', NULL)), ('ab', 'c', array('x', NULL)), ('ab', 'c', array('x', 'null')),
        (NULL, 'c', NULL), ('c', NULL, NULL), ('', 'c', NULL), ('-', 'c', NULL) AS t(a, b, c)""")
    assert df.select(compare.row_digest(df, df.columns)).distinct().count() == df.count()


def test_comparisons_shuffle_no_whole_rows(spark, sf001):
    for job in (check_jobs.chunk_checksums, check_jobs.replica_diff_by_key):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        groups = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert groups and not any("email" in line for line in groups)
    assert "Expand" not in check_jobs.table_profile(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_schema_drift_statuses(spark):
    src = spark.createDataFrame([], "a bigint, b string, c int, d date")
    tgt = spark.createDataFrame([], "a bigint, c int, b string, d timestamp, e int")
    got = compare.schema_drift(src, tgt)
    assert_same_rows(got, [
        ("a", "bigint", "bigint", 1, 1, "same"), ("b", "string", "string", 2, 3, "moved"),
        ("c", "int", "int", 3, 2, "moved"), ("d", "date", "timestamp", 4, 4, "retyped"),
        ("e", None, "int", None, 5, "dropped")])
    src2 = spark.createDataFrame([], "a bigint, z int")
    assert compare.schema_drift(src2, tgt).where("column_name = 'z'").first()["status"] == "added"


def test_shopper_schema_is_unchanged(spark, sf001):
    assert {r["status"] for r in check_jobs.schema_drift_check(spark, sf001).collect()} == {"same"}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_emails_within_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(duck_rows(path, "SELECT shop_id, COUNT(DISTINCT lower(trim(email))) FROM shopper GROUP BY 1"))
    got = {r[0]: r[1] for r in check_jobs.approx_distinct_emails_per_shop(spark, path).collect()}
    assert set(got) == set(exact)
    for shop, n in exact.items():
        assert abs(got[shop] - n) <= 0.05 * n + 2


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    vals: dict[int, list[float]] = {}
    for shop, v in duck_rows(path, "SELECT shop_id, CAST(total_paid AS DOUBLE) FROM shop_order "
                                   "WHERE valid = 1 AND total_paid IS NOT NULL"):
        vals.setdefault(shop, []).append(v)
    got = {r[0]: r for r in check_jobs.approx_order_total_quantiles(spark, path).collect()}
    assert set(got) == set(vals)
    for shop, xs in vals.items():
        xs.sort()
        n = len(xs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[shop][name]
            lo = next(i for i, x in enumerate(xs) if x == v) + 1
            hi = max(i for i, x in enumerate(xs) if x == v) + 1
            exact_rank = math.ceil(q * n)
            assert lo <= exact_rank + 0.01 * n and hi >= exact_rank - 0.01 * n, (shop, q)


def check_heavy(rows, counts, n):
    reported = {r[0]: r[1] for r in rows}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in reported, item
        if c < 0.009 * n:
            assert item not in reported, item
    for item, est in reported.items():
        assert abs(est - counts[item]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_heavy_shoppers_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    counts = dict(duck_rows(path, "SELECT shopper_id, COUNT(*) FROM shop_order GROUP BY 1"))
    n = sum(counts.values())
    rows = check_jobs.approx_heavy_shoppers(spark, path).collect()
    check_heavy(rows, counts, n)
    assert 1 in {r[0] for r in rows}


def test_heavy_hitters_many_partitions(spark):
    # Made-up skew: one item holds a third of the rows, a few hold about one percent.
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1))
        .when(F.col("id") % 50 == 1, F.lit(-2))
        .when(F.col("id") % 101 == 2, F.lit(-3))
        .otherwise(F.col("id") % 50_000).alias("x")).repartition(24)
    counts = {r[0]: r[1] for r in df.groupBy("x").count().collect()}
    rows = sketches.heavy_hitters(df, "x", 0.01, 0.001).collect()
    check_heavy(rows, counts, 300_000)
    assert {r[0] for r in rows} >= {-1, -2}


def test_sampled_check_same_seed_same_result(spark, sf001):
    a = check_jobs.sampled_replica_check(spark, sf001).first()
    b = check_jobs.sampled_replica_check(spark, sf001).first()
    assert tuple(a) == tuple(b)
    assert a["low"] <= a["mismatch_rate"] <= a["high"]


def test_sampled_interval_covers_exact_rate(spark, sf001):
    src = spark.read.parquet(f"{sf001}/shopper.parquet")
    tgt = spark.read.parquet(f"{sf001}/shopper_replica.parquet")
    report = compare.sync_report(src, tgt, "s").first()
    exact_rate = (duck_rows(sf001, """
        SELECT COUNT(*) FROM (SELECT * FROM shopper EXCEPT SELECT * FROM shopper_replica) x""")[0][0]
                  / report["source_rows"])
    hits = 0
    seeds = range(20)
    for seed in seeds:
        row = compare.sampled_replica_check(src, tgt, 0.1, seed).first()
        hits += row["low"] <= exact_rate <= row["high"]
    assert hits >= 16
