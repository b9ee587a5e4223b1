"""Copy checks: does the target copy of a table agree with its source, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.operators import compare, discovery, reconcile, sketches
from mirrorkit.sources.tables import ParquetSource

# Width of the key ranges compared by the range checksums.
CHECKSUM_WIDTH = 10_000
# Sampling rate and seed of the sampled copy check.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ParquetSource(spark, source_dir).read(name)


def replica_diff_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shopper_id as same, changed, duplicated, missing or extra in the copy."""
    return compare.replica_diff_by_key(_t(spark, source_dir, "shopper"),
                                       _t(spark, source_dir, "shopper_replica"), "shopper_id")


def chunk_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per 10,000-key range: rows on both sides and whether the range differs."""
    return compare.chunk_checksums(_t(spark, source_dir, "shopper"),
                                   _t(spark, source_dir, "shopper_replica"), "shopper_id",
                                   CHECKSUM_WIDTH)


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Added, dropped, retyped and moved columns between shopper and its copy."""
    return compare.schema_drift(_t(spark, source_dir, "shopper"),
                                _t(spark, source_dir, "shopper_replica"))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the order table."""
    return compare.table_profile(_t(spark, source_dir, "shop_order"))


def replica_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the shopper copy lags its source by latest update time."""
    return compare.replica_lag(_t(spark, source_dir, "shopper"),
                               _t(spark, source_dir, "shopper_replica"), "shopper_id", "date_upd",
                               "shopper")


def sampled_replica_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of sampled shopper rows the copy lacks or holds differently, with a 95% interval."""
    return compare.sampled_replica_check(_t(spark, source_dir, "shopper"),
                                         _t(spark, source_dir, "shopper_replica"),
                                         SAMPLE_FRACTION, SAMPLE_SEED)


def approx_distinct_emails_per_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customer emails per shop, case and spaces ignored."""
    return sketches.approx_distinct_emails_per_shop(_t(spark, source_dir, "shopper"))


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of valid order totals per shop."""
    return sketches.approx_order_total_quantiles(_t(spark, source_dir, "shop_order"))


def approx_heavy_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers placing at least 1% of all orders, with estimated order counts."""
    found = sketches.heavy_hitters(_t(spark, source_dir, "shop_order"), "shopper_id", 0.01, 0.001)
    return found.select("shopper_id", F.col("est").alias("est_orders"))


def reconcile_by_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows in which shopper and its distant copy differ, found by exchanging small summaries."""
    return reconcile.reconcile_by_difference(_t(spark, source_dir, "shopper"), _t(spark, source_dir, "shopper_replica"))


def rekeyed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that shopper and its copy hold under different keys."""
    return reconcile.rekeyed_rows(_t(spark, source_dir, "shopper"), _t(spark, source_dir, "shopper_replica"), "shopper_id")


LINKED_TABLES = ("storefront", "shopper", "shop_order", "voucher", "order_voucher")


def find_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest sets of columns that tell the rows of each copied table apart."""
    return discovery.unique_keys_report({n: _t(spark, source_dir, n) for n in (*LINKED_TABLES, "shopper_replica")})


def find_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the copied tables refer to which."""
    return discovery.find_references({n: _t(spark, source_dir, n) for n in LINKED_TABLES})
