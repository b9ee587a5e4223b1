"""Change-feed jobs: dedupe the feed, apply it to copies, and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.operators import changes
from mirrorkit.operators.compare import replica_diff_by_key
from mirrorkit.operators.merge import KeyedTable
from mirrorkit.operators.restatement import restate, restated_days
from mirrorkit.operators.shop import shop_revenue_daily
from mirrorkit.operators.sinks import Target
from mirrorkit.operators.watermarks import WatermarkStore
from mirrorkit.sources.tables import ParquetSource

# Moment of the rebuilt customer snapshot.
SNAPSHOT_AS_OF = "2024-11-15 00:00:00"
# Watermark left by the previous incremental order sync.
ORDER_WATERMARK = "2024-10-01 00:00:00"

GROUP_SNAPSHOT_COLUMNS = ["table_name", "row_key", "snapshot_at", "shop_id", "email", "first_name", "newsletter", "optin",
                          "active", "deleted", "current_state", "valid", "total_paid", "date_upd"]


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ParquetSource(spark, source_dir).read(name)


def change_log_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per change, dropping redelivered copies."""
    return changes.dedupe_changes(_t(spark, source_dir, "change_log"))


def _apply_to_keyed_copy(spark, base: DataFrame, log: DataFrame, table: str, key: str,
                         image_schema: str, columns: list[str], types=None) -> DataFrame:
    target = Target.create(spark, f"apply_{table}")
    copy = KeyedTable(target, table, key)
    copy.create(base.select(*columns))
    latest = changes.latest_changes(log, table)
    copy.merge(upserts=changes.image_rows(latest, key, image_schema, columns, types),
               deletes=changes.deleted_keys(latest, key))
    return copy.read()


def apply_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the shopper changes into a keyed copy of shopper; read the copy back."""
    return _apply_to_keyed_copy(spark, _t(spark, source_dir, "shopper"),
                                _t(spark, source_dir, "change_log"), "shopper", "shopper_id",
                                changes.SHOPPER_IMAGE_SCHEMA, changes.SHOPPER_COLUMNS)


def apply_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the order changes into a keyed copy of shop_order; read the copy back."""
    return _apply_to_keyed_copy(spark, _t(spark, source_dir, "shop_order"),
                                _t(spark, source_dir, "change_log"), "shop_order", "order_id",
                                changes.ORDER_IMAGE_SCHEMA, changes.ORDER_COLUMNS,
                                changes.ORDER_TYPES)


def snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shopper table as it stood on 2024-11-15, from base and committed changes."""
    return changes.snapshot_as_of(_t(spark, source_dir, "shopper"),
                                  _t(spark, source_dir, "change_log"), SNAPSHOT_AS_OF)


def consistent_group_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shopper and order copies as they stood at the latest moment that both feeds have reached.

    Both are written as one table and published by one change of its view, so readers never see
    the one without the other; ``shopper`` and ``shop_order`` are views on it.
    """
    log = _t(spark, source_dir, "change_log")
    cut = changes.common_cut(log, ["shopper", "shop_order"])
    parts, target = [], Target.create(spark, "group_snapshot")
    for table, key, image, columns, types in (
            ("shopper", "shopper_id", changes.SHOPPER_IMAGE_SCHEMA, changes.SHOPPER_COLUMNS, None),
            ("shop_order", "order_id", changes.ORDER_IMAGE_SCHEMA, changes.ORDER_COLUMNS, changes.ORDER_TYPES)):
        rows = _t(spark, source_dir, table).select(*columns)
        if cut is not None:
            rows = changes.apply_latest(rows, changes.latest_changes(log, table, cut), key, image, columns, types)
        parts.append(rows.withColumnRenamed(key, "row_key").withColumn("table_name", F.lit(table)))
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    both = both.withColumn("snapshot_at", F.lit(cut).cast("timestamp_ntz")).select(*GROUP_SNAPSHOT_COLUMNS)
    target.replace(both, "group_snapshot")
    for table, key, columns in (("shopper", "shopper_id", changes.SHOPPER_COLUMNS), ("shop_order", "order_id", changes.ORDER_COLUMNS)):
        shown = ", ".join(f"row_key AS {key}" if c == key else c for c in columns)
        target.publish_query(table, "group_snapshot", f"SELECT {shown} FROM {target.qualified('group_snapshot')} WHERE table_name = '{table}'")
    return target.read("group_snapshot")


def restated_shop_revenue(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Shop days whose reported revenue no longer holds after the change feed; corrects the stored report."""
    orders = _t(spark, source_dir, "shop_order")
    target = target or Target.create(spark, "restated_revenue")
    target.replace(shop_revenue_daily(orders), "shop_revenue_daily")
    target.replace(restated_days(orders, _t(spark, source_dir, "change_log")), "restated_days")
    restate(target, "shop_revenue_daily", target.read("restated_days"))
    return target.read("restated_days")


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes, late changes and the worst delay per table and commit day."""
    return changes.late_change_report(_t(spark, source_dir, "change_log"))


def incremental_sync_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the orders updated after the stored watermark; return that increment.

    The target starts as the copy the previous run left: every order not updated
    after the watermark. The increment is read back from the target.
    """
    orders = _t(spark, source_dir, "shop_order")
    target = Target.create(spark, "incremental_orders")
    store = WatermarkStore(target)
    wm = F.lit(ORDER_WATERMARK).cast("timestamp_ntz")
    copy = KeyedTable(target, "shop_order", "order_id")
    copy.create(orders.where(~F.coalesce(F.col("date_upd") > wm, F.lit(False))))
    store.save("shop_order", ORDER_WATERMARK)
    sync_increment(orders, copy, store, "shop_order", "date_upd")
    return copy.read().where(F.col("date_upd") > wm)


def sync_increment(source: DataFrame, copy: KeyedTable, store: WatermarkStore, name: str,
                   updated: str) -> int:
    """Upsert rows updated after the stored watermark; advance it after the write.

    Returns the number of rows in the increment.
    """
    mark = store.load(name)
    increment = source if mark is None else source.where(
        F.col(updated) > F.lit(mark).cast("timestamp_ntz"))
    stats = increment.agg(F.count(F.lit(1)).alias("n"), F.max(updated).alias("m")).first()
    if stats["n"] == 0:
        return 0
    copy.merge(upserts=increment)
    if stats["m"] is not None:
        store.save(name, str(stats["m"]))
    return int(stats["n"])


def replica_repair_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair a stale keyed shopper copy in place by key; read it back."""
    source = _t(spark, source_dir, "shopper")
    target = Target.create(spark, "repair_shopper")
    copy = KeyedTable(target, "shopper", "shopper_id")
    copy.create(_t(spark, source_dir, "shopper_replica"))
    repair_by_key(source, copy)
    return copy.read()


def repair_by_key(source: DataFrame, copy: KeyedTable) -> int:
    """Upsert keys that differ from the source and delete keys it lacks; return buckets."""
    diff = replica_diff_by_key(source, copy.read(), copy.key)
    needs_row = diff.where(F.col("status").isin("missing", "changed", "duplicated")).select(copy.key)
    upserts = source.join(needs_row, copy.key, "left_semi")
    deletes = diff.where(F.col("status") == "extra").select(copy.key)
    return copy.merge(upserts=upserts, deletes=deletes)


INCREMENTAL_SYNC_SINCE_SQL = """
SELECT * FROM shop_order WHERE date_upd > TIMESTAMP '2024-10-01 00:00:00'
"""

REPLICA_REPAIR_MERGE_SQL = "SELECT * FROM shopper"
