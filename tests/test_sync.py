"""Copy behaviour: ranks and chunks, pages, replace, append, chunked and group refreshes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mirrorkit.functions.names import split_table_lists
from mirrorkit.operators.chunks import chunk_boundaries, rank_rows, scan_chunked, scan_page
from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.sinks import SchemaMismatch, Target
from mirrorkit.plans import copy_jobs
from mirrorkit.sources.tables import ParquetSource
from tests.oracle import assert_same_rows, duck_rows

# Orders with gaps in their keys, so that key and rank differ.
GAPPED = "SELECT * FROM shop_order WHERE order_id % 7 <> 0"


def gapped_orders(spark, folder):
    return spark.read.parquet(f"{folder}/shop_order.parquet").where("order_id % 7 <> 0")


def same_rows(a, b):
    row = sync_report(a, b, "t").first()
    assert row["in_sync"], row


def test_scan_table_is_the_source(spark, sf001):
    assert_same_rows(copy_jobs.scan_shopper(spark, sf001), duck_rows(sf001, "SELECT * FROM shopper"))


@pytest.mark.parametrize("rows_per_bucket", [10**9, 333])
def test_chunks_follow_global_ranks(spark, sf001, rows_per_bucket):
    got = scan_chunked(gapped_orders(spark, sf001), "order_id", 1000, rows_per_bucket)
    want = duck_rows(sf001, f"""
        SELECT *, CAST((row_number() OVER (ORDER BY order_id) - 1) // 1000 AS BIGINT) AS chunk_id
        FROM ({GAPPED}) t""")
    assert_same_rows(got, want)


def test_chunk_boundaries_match_ranks(spark, sf001):
    got = chunk_boundaries(gapped_orders(spark, sf001), "order_id", 1000, rows_per_bucket=500)
    want = duck_rows(sf001, f"""
        SELECT chunk_id, MIN(order_id), MAX(order_id), COUNT(*) FROM (
          SELECT order_id, CAST((row_number() OVER (ORDER BY order_id) - 1) // 1000 AS BIGINT)
                 AS chunk_id FROM ({GAPPED}) t) c GROUP BY chunk_id""")
    assert_same_rows(got, want)


def test_ranks_with_null_and_repeated_keys(spark):
    # Made-up keys: nulls and repeats must still get distinct ranks 1..n.
    rows = [(None, "a"), (3, "b"), (3, "c"), (1, "d"), (None, "e"), (2, "f")] * 50
    df = spark.createDataFrame(rows, "k long, v string")
    ranked = rank_rows(df, "k", rows_per_bucket=40).collect()
    assert sorted(r["_rank"] for r in ranked) == list(range(1, len(rows) + 1))
    by_rank = sorted(ranked, key=lambda r: r["_rank"])
    keys = [r["k"] for r in by_rank]
    assert keys[:100] == [None] * 100
    assert keys[100:] == sorted(keys[100:])


@pytest.mark.parametrize("offset,limit", [(500, 500), (0, 10), (4000, 5000), (99999, 3)])
def test_page_matches_sql(spark, sf001, offset, limit):
    got = scan_page(gapped_orders(spark, sf001), "order_id", offset, limit)
    want = duck_rows(sf001, f"{GAPPED} ORDER BY order_id LIMIT {limit} OFFSET {offset}")
    assert_same_rows(got, want)


def test_deep_page_uses_ranks(spark, sf001, monkeypatch):
    from mirrorkit.operators import chunks

    monkeypatch.setattr(chunks, "TOP_K_PAGE_LIMIT", 10)
    got = scan_page(gapped_orders(spark, sf001), "order_id", 700, 300, rows_per_bucket=400)
    want = duck_rows(sf001, f"{GAPPED} ORDER BY order_id LIMIT 300 OFFSET 700")
    assert_same_rows(got, want)


def test_pages_cover_table_without_overlap(spark, sf001):
    orders = gapped_orders(spark, sf001)
    pages = [scan_page(orders, "order_id", o, 1000) for o in range(0, 5000, 1000)]
    union = pages[0]
    for p in pages[1:]:
        union = union.unionByName(p)
    same_rows(union, orders)


def test_replace_keeps_old_table_when_write_fails(spark, sf001):
    source = ParquetSource(spark, sf001)
    target = Target.create(spark, "replace_fail")
    target.replace(source.read("storefront"), "shop")
    broken = source.read("shopper").withColumn(
        "shop_id", F.when(F.col("shopper_id") > 5, F.raise_error(F.lit("boom"))).otherwise(1))
    with pytest.raises(PySparkException):
        target.replace(broken, "shop")
    same_rows(target.read("shop"), source.read("storefront"))


def test_append_refuses_other_schema(spark, sf001):
    source = ParquetSource(spark, sf001)
    target = Target.create(spark, "append_refuse")
    target.replace(source.read("storefront"), "shop")
    with pytest.raises(SchemaMismatch):
        target.append(source.read("storefront").withColumn("active", F.col("active").cast("int")),
                      "shop")
    with pytest.raises(SchemaMismatch):
        target.append(source.read("storefront").drop("deleted"), "shop")
    same_rows(target.read("shop"), source.read("storefront"))


def test_append_is_multiset_union(spark, sf001):
    want = duck_rows(sf001, """
        SELECT * FROM shop_order WHERE date_add < TIMESTAMP '2024-07-01'
        UNION ALL SELECT * FROM shop_order WHERE date_add >= TIMESTAMP '2024-01-01'""")
    assert_same_rows(copy_jobs.append_order_slices(spark, sf001), want)


def test_sync_table_replaces_other_schema_and_repeats(spark, sf001):
    source = ParquetSource(spark, sf001)
    got = copy_jobs.sync_shopper(spark, sf001)
    assert got.schema == source.read("shopper").schema
    same_rows(got, source.read("shopper"))


def test_groups_parse_as_typed(spark, sf001):
    got = split_table_lists(spark.read.parquet(f"{sf001}/refresh_schedule.parquet"))
    want = [
        ("hourly", 1, "shopper", True), ("hourly", 2, "shop_order", True),
        ("hourly", 3, "order_voucher", True),
        ("daily", 1, "storefront", True), ("daily", 2, "voucher", True),
        ("weekly", 1, "shopper_replica", True),
        ("legacy", 1, "shopper", True), ("legacy", 2, "shop_order;drop", False),
        ("legacy", 3, "../address", False),
    ]
    assert_same_rows(got, want)


def test_hourly_and_daily_counts(spark, sf001):
    hourly = {r[0]: (r[1], r[2]) for r in copy_jobs.sync_hourly(spark, sf001).collect()}
    assert list(hourly) == ["shopper", "shop_order", "order_voucher"]
    for name, (s, t) in hourly.items():
        assert s == t == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    daily = [r[0] for r in copy_jobs.sync_daily(spark, sf001).collect()]
    assert daily == ["storefront", "voucher"]


def test_sync_report_matches_except_all(spark, sf001):
    want = duck_rows(sf001, """
        SELECT 'shopper', (SELECT COUNT(*) FROM shopper), (SELECT COUNT(*) FROM shopper_replica),
               (SELECT COUNT(*) FROM (SELECT * FROM shopper EXCEPT ALL SELECT * FROM shopper_replica)),
               (SELECT COUNT(*) FROM (SELECT * FROM shopper_replica EXCEPT ALL SELECT * FROM shopper)),
               false""")
    assert_same_rows(copy_jobs.shopper_sync_report(spark, sf001), want)


def test_clone_schema_lists_source_columns(spark, sf001):
    got = copy_jobs.clone_order_schema(spark, sf001).orderBy("position").collect()
    src = spark.read.parquet(f"{sf001}/shop_order.parquet")
    assert [(r[1], r[2]) for r in got] == [(f.name, f.dataType.simpleString()) for f in src.schema]
    assert {r[3] for r in got} == {0}


def test_month_copy_matches_sql(spark, sf001):
    got = copy_jobs.orders_by_month_folder(spark, sf001)
    want = duck_rows(sf001, "SELECT *, strftime(date_add, '%Y-%m') FROM shop_order")
    assert_same_rows(got, want)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_month_copy_leaves_no_stale_month(spark, sf001, mode):
    from mirrorkit.operators.snapshots import replace_by_month

    orders = spark.read.parquet(f"{sf001}/shop_order.parquet")
    fewer = orders.where("date_add < TIMESTAMP_NTZ '2023-01-01'")
    broken = orders.withColumn("valid", F.raise_error(F.lit("boom")).cast("tinyint"))
    target = Target.create(spark, "month_copy")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        replace_by_month(target, orders, "shop_order", "date_add")
        replace_by_month(target, fewer, "shop_order", "date_add")
        with pytest.raises(PySparkException):
            replace_by_month(target, broken, "shop_order", "date_add")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    same_rows(target.read("shop_order").drop("order_month"), fewer)


def test_old_copies_are_dropped_on_request(spark, sf001):
    shops = spark.read.parquet(f"{sf001}/storefront.parquet")
    target = Target.create(spark, "old_copies")
    written = [target.replace(shops, "shop").version for _ in range(4)]
    other = Target(spark, target.namespace)
    assert other.keep_latest("shop", 1) == []  # it wrote none of them
    assert target.keep_latest("shop", 2) == written[:2]
    tables = {t.name for t in spark.catalog.listTables(target.namespace)}
    assert tables == {"shop", *written[2:]}
    same_rows(target.read("shop"), shops)


@pytest.mark.parametrize("keys", [["k"], ["name"], ["shop", "name"]], ids=str)
def test_ranks_split_any_key(spark, keys):
    # Made-up skew: one number holds a third of the rows, all names start alike, and the
    # first column of the composite key has two values only.
    from mirrorkit.operators.chunks import BUCKET, plan_buckets, with_bucket

    df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 500 ELSE id END AS k",
        "CASE WHEN id % 1000 = 7 THEN NULL ELSE concat('order-number-', id * 7919 % 30011) END AS name",
        "IF(id % 10 = 0, 2, 1) AS shop", "id AS v")
    buckets = plan_buckets(df, keys, rows_per_bucket=2_000)
    sizes = [r[1] for r in with_bucket(df, keys, buckets).groupBy(BUCKET).count().collect()]
    assert len(sizes) == 15 and max(sizes) < 4_000
    by_rank = rank_rows(df, keys, rows_per_bucket=2_000).orderBy("_rank").collect()
    assert [r["_rank"] for r in by_rank] == list(range(1, 30_001))
    order = [tuple((r[k] is not None, r[k]) for k in keys) for r in by_rank]
    assert order == sorted(order, key=lambda row: tuple((there, value if there else 0) for there, value in row))
