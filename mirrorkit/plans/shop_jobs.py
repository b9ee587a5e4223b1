"""Web-shop report jobs: each takes a session and the folder of the copied tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorkit.operators import shop
from mirrorkit.sources.tables import ParquetSource

# As-of moment of the win-back audience.
LAPSED_AS_OF = "2025-01-01 00:00:00"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ParquetSource(spark, source_dir).read(name)


def shop_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily valid orders and revenue per shop."""
    return shop.shop_revenue_daily(_t(spark, source_dir, "shop_order"))


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly valid orders and revenue per cleaned payment method."""
    return shop.payment_mix_monthly(_t(spark, source_dir, "shop_order"))


def shopper_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shopper: orders, valid orders, spend, first and last order time."""
    return shop.shopper_order_summary(_t(spark, source_dir, "shop_order"))


def top_shoppers_per_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-spending shoppers of each shop."""
    return shop.top_shoppers_per_shop(_t(spark, source_dir, "shop_order"))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers of each first-order month still ordering in later months."""
    return shop.monthly_cohort_retention(_t(spark, source_dir, "shop_order"))


def newsletter_optin_by_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live shoppers per shop and how many accept newsletter and partner offers."""
    return shop.newsletter_optin_by_shop(_t(spark, source_dir, "storefront"),
                                         _t(spark, source_dir, "shopper"))


def lapsed_optin_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers whose last valid order is more than 180 days before 2025-01-01."""
    return shop.lapsed_optin_shoppers(_t(spark, source_dir, "shopper"),
                                      _t(spark, source_dir, "shop_order"), LAPSED_AS_OF)


def shopper_email_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts sharing an email once case and surrounding spaces are ignored."""
    return shop.shopper_email_dedupe(_t(spark, source_dir, "shopper"))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose reference points at no row of the referenced table."""
    names = ("storefront", "shopper", "shop_order", "voucher", "order_voucher")
    return shop.orphan_references({n: _t(spark, source_dir, n) for n in names})


def voucher_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per voucher: uses, orders, total discount and over-limit use."""
    return shop.voucher_usage_summary(_t(spark, source_dir, "voucher"),
                                      _t(spark, source_dir, "order_voucher"))


def order_voucher_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the same voucher applied more than once."""
    return shop.order_voucher_repeats(_t(spark, source_dir, "order_voucher"))


def shared_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order references shared by several orders."""
    return shop.shared_order_references(_t(spark, source_dir, "shop_order"))
