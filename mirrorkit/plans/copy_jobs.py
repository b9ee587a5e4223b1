"""Copy jobs over the web-shop tables: each takes a session and the source folder.

Every job reads the source tables under ``source_dir`` (``<name>.parquet``), writes to
a fresh target namespace in the session's shared folder, and returns what it read back
from the target, so the result shows what arrived rather than what was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.functions.names import split_table_lists
from mirrorkit.operators.chunks import chunk_boundaries, scan_chunked, scan_page
from mirrorkit.operators.clustering import clustered_copy, files_per_filter
from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.sinks import Target, describe_columns
from mirrorkit.operators.snapshots import replace_by_month
from mirrorkit.plans.sync import sync_group, sync_table, sync_table_chunked
from mirrorkit.sources.tables import ParquetSource, scan_table

ORDER_KEY = "order_id"
CHUNK_ROWS = 100_000


def scan_shopper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row and column of the shopper table."""
    return scan_table(ParquetSource(spark, source_dir), "shopper")


def scan_orders_chunked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their chunk number, 100,000 rows per chunk in ascending order_id."""
    orders = ParquetSource(spark, source_dir).read("shop_order")
    return scan_chunked(orders, ORDER_KEY, CHUNK_ROWS)


def order_chunk_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order_id and row count of each 100,000-row chunk."""
    orders = ParquetSource(spark, source_dir).read("shop_order")
    return chunk_boundaries(orders, ORDER_KEY, CHUNK_ROWS)


def second_order_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders ranked 501 to 1000 by order_id."""
    orders = ParquetSource(spark, source_dir).read("shop_order")
    return scan_page(orders, ORDER_KEY, offset=500, limit=500)


def clone_order_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recreate shop_order empty over a target table of the same name with other columns."""
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "clone_schema")
    target.replace(source.read("storefront"), "shop_order")
    target.clone_schema(source.read("shop_order"), "shop_order")
    copy = target.read("shop_order")
    rows = copy.count()
    return describe_columns(copy).withColumn("target_rows", F.lit(rows).cast("long"))


def replace_stale_shopper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a stale shopper copy with the source's rows; read the target back."""
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "write_replace")
    target.replace(source.read("shopper_replica"), "shopper")
    target.replace(source.read("shopper"), "shopper")
    return target.read("shopper")


def append_order_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders before July 2024, then append the orders from January 2024 on."""
    source = ParquetSource(spark, source_dir)
    orders = source.read("shop_order")
    target = Target.create(spark, "write_append")
    target.replace(orders.where(F.col("date_add") < F.lit("2024-07-01").cast("timestamp_ntz")),
                   "shop_order")
    target.append(orders.where(F.col("date_add") >= F.lit("2024-01-01").cast("timestamp_ntz")),
                  "shop_order")
    return target.read("shop_order")


def sync_shopper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy shopper whole over a target table of that name with another schema."""
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "sync_table")
    target.replace(source.read("storefront"), "shopper")
    sync_table(source, target, "shopper")
    return target.read("shopper")


def sync_orders_chunked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy shop_order in 100,000-row chunks; read the published copy back."""
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "sync_chunked")
    sync_table_chunked(spark, source, target, "shop_order", ORDER_KEY, CHUNK_ROWS)
    return target.read("shop_order")


def resume_orders_chunked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a chunked copy before its first chunk job, restart it, then run it once more.

    The first call is time-boxed to no chunk jobs; the restart reads the recorded
    progress and finishes; the third call finds every chunk recorded and only publishes.
    """
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "resume_chunked")
    first = sync_table_chunked(spark, source, target, "shop_order", ORDER_KEY, CHUNK_ROWS,
                               chunks_per_job=1, max_jobs=0)
    sync_table_chunked(spark, source, target, "shop_order", ORDER_KEY, CHUNK_ROWS,
                       chunks_per_job=1, run_id=first.run_id)
    sync_table_chunked(spark, source, target, "shop_order", ORDER_KEY, CHUNK_ROWS,
                       chunks_per_job=1, run_id=first.run_id)
    return target.read("shop_order")


def _refresh(spark: SparkSession, source_dir: str, group: str) -> DataFrame:
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, f"sync_{group}")
    return sync_group(spark, source, target, source.read("refresh_schedule"), group)


def sync_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the hourly group of the schedule; rows per table on both sides."""
    return _refresh(spark, source_dir, "hourly")


def sync_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the daily group of the schedule; rows per table on both sides."""
    return _refresh(spark, source_dir, "daily")


def sync_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the weekly group (disabled in the schedule, run on request)."""
    return _refresh(spark, source_dir, "weekly")


def refresh_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean table lists of every refresh group, with unsafe names flagged."""
    return split_table_lists(ParquetSource(spark, source_dir).read("refresh_schedule"))


def shopper_sync_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does the stale shopper copy agree with its source? Counts on both sides."""
    source = ParquetSource(spark, source_dir)
    return sync_report(source.read("shopper"), source.read("shopper_replica"), "shopper")


def orders_by_month_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy shop_order into folders split by order month, replacing an earlier copy; read it back."""
    target = Target.create(spark, "orders_by_month")
    orders = ParquetSource(spark, source_dir).read("shop_order")
    for _ in range(2):
        replace_by_month(target, orders, "shop_order", "date_add")
    return target.read("shop_order")


# Revenue per shop and day, answered from the target's copies of the order table.
COPIED_SHOP_REVENUE_SQL = """
SELECT shop_id, CAST(date_add AS DATE) AS order_date, COUNT(*) AS orders,
       CAST(SUM(total_paid) AS DECIMAL(30,6)) AS revenue
FROM shop_order
WHERE valid = 1
GROUP BY shop_id, CAST(date_add AS DATE)
"""


def copied_shop_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy shopper and shop_order into a fresh target, then query the copies with SQL."""
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "flagship")
    for name in ("shopper", "shop_order"):
        sync_table(source, target, name)
    return target.sql(COPIED_SHOP_REVENUE_SQL)


# What the copy jobs return, stated over the source tables.
SCAN_TABLE_SQL = "SELECT * FROM shopper"
SHOPPER_COPY_SQL = "SELECT * FROM shopper"
ORDER_COPY_SQL = "SELECT * FROM shop_order"
SCAN_PAGE_SQL = "SELECT * FROM shop_order ORDER BY order_id LIMIT 500 OFFSET 500"
SCAN_CHUNKED_SQL = """
SELECT *, CAST((row_number() OVER (ORDER BY order_id) - 1) // 100000 AS BIGINT) AS chunk_id
FROM shop_order
"""
CHUNK_BOUNDARIES_SQL = """
SELECT chunk_id, MIN(order_id) AS first_key, MAX(order_id) AS last_key, COUNT(*) AS rows
FROM (SELECT order_id,
             CAST((row_number() OVER (ORDER BY order_id) - 1) // 100000 AS BIGINT) AS chunk_id
      FROM shop_order) c
GROUP BY chunk_id
"""
WRITE_APPEND_SQL = """
SELECT * FROM shop_order WHERE date_add < TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT * FROM shop_order WHERE date_add >= TIMESTAMP '2024-01-01 00:00:00'
"""
SNAPSHOT_TO_PARTITIONED_FOLDER_SQL = "SELECT *, strftime(date_add, '%Y-%m') AS order_month FROM shop_order"
SYNC_REPORT_SQL = """
SELECT 'shopper' AS table_name,
       (SELECT COUNT(*) FROM shopper) AS source_rows,
       (SELECT COUNT(*) FROM shopper_replica) AS target_rows,
       (SELECT COUNT(*) FROM (SELECT * FROM shopper EXCEPT ALL SELECT * FROM shopper_replica) m)
         AS missing_rows,
       (SELECT COUNT(*) FROM (SELECT * FROM shopper_replica EXCEPT ALL SELECT * FROM shopper) e)
         AS extra_rows,
       (SELECT COUNT(*) FROM (SELECT * FROM shopper EXCEPT ALL SELECT * FROM shopper_replica) m) = 0
       AND (SELECT COUNT(*) FROM (SELECT * FROM shopper_replica EXCEPT ALL SELECT * FROM shopper) e) = 0
         AS in_sync
"""
PARSE_REFRESH_GROUPS_SQL = """
WITH items AS (
  SELECT group_name, trim(unnest(string_split(table_list, ','))) AS table_name,
         generate_subscripts(string_split(table_list, ','), 1) AS raw_pos
  FROM refresh_schedule),
firsts AS (SELECT group_name, table_name, MIN(raw_pos) AS raw_pos FROM items
           WHERE length(table_name) > 0 GROUP BY 1, 2)
SELECT group_name,
       CAST(row_number() OVER (PARTITION BY group_name ORDER BY raw_pos) AS INTEGER) AS position,
       table_name, regexp_full_match(table_name, '[A-Za-z0-9_]+') AS valid
FROM firsts
"""
SYNC_HOURLY_SQL = """
SELECT 'shopper' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows FROM shopper
UNION ALL SELECT 'shop_order', COUNT(*), COUNT(*) FROM shop_order
UNION ALL SELECT 'order_voucher', COUNT(*), COUNT(*) FROM order_voucher
"""
SYNC_DAILY_SQL = """
SELECT 'storefront' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows FROM storefront
UNION ALL SELECT 'voucher', COUNT(*), COUNT(*) FROM voucher
"""
SYNC_WEEKLY_SQL = """
SELECT 'shopper_replica' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows
FROM shopper_replica
"""


def clustered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the orders clustered by shop and date; per shop and month, the files that a query reads."""
    target = Target.create(spark, "clustered")
    clustered_copy(target, ParquetSource(spark, source_dir).read("shop_order"), "shop_order", ("shop_id", "date_add"))
    month = F.date_format("date_add", "yyyy-MM")
    return files_per_filter(target.read("shop_order"), {
        "shop_id": (F.col("shop_id"), F.col("shop_id").cast("string")), "date_add": (month, month)})
