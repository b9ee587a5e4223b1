"""Customer jobs: accounts of one person, past versions, masked copies, and who redeems vouchers."""

from __future__ import annotations

import os
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorkit.operators import customers, erasure, history, identity, propensity, shop, subset
from mirrorkit.operators.masking import mask_shoppers
from mirrorkit.operators.sinks import Target
from mirrorkit.plans.dump_jobs import DUMPED_KEY, DUMPED_TABLE
from mirrorkit.sources import dumps
from mirrorkit.sources.tables import ParquetSource

# A test copy takes every customer whose id this number divides.
SAMPLED_EVERY = 20
# Vouchers starting before this moment train the model; later ones are scored.
VOUCHER_CUTOFF = "2024-07-01 00:00:00"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return ParquetSource(spark, source_dir).read(name)


def shopper_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked by email or address phone, transitively; smallest id names it."""
    lines, schema = _address_dumps(spark, source_dir)
    addresses = dumps.decode_rows(lines, schema, DUMPED_TABLE)
    return identity.shopper_identity_groups(_t(spark, source_dir, "shopper"), addresses)


def _address_dumps(spark: SparkSession, source_dir: str) -> tuple[DataFrame, StructType]:
    lines = _t(spark, source_dir, "dump_line")
    return lines, dumps.schema_from_definition(dumps.table_definition(lines, DUMPED_TABLE))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person: all their accounts, their current address and their orders."""
    lines, schema = _address_dumps(spark, source_dir)
    shoppers = _t(spark, source_dir, "shopper")
    groups = identity.shopper_identity_groups(shoppers, dumps.decode_rows(lines, schema, DUMPED_TABLE))
    addresses = dumps.latest_rows(lines, schema, DUMPED_KEY, DUMPED_TABLE)
    return customers.customer_master(shoppers, groups, addresses, _t(spark, source_dir, "shop_order"))


def erase_deleted_customers(spark: SparkSession, source_dir: str, target: Target | None = None) -> DataFrame:
    """Copy the tables with personal data, then erase deleted customers from the copies; one receipt each."""
    lines, schema = _address_dumps(spark, source_dir)
    target = target or Target.create(spark, "erasure")
    for name in ("shopper", "shop_order", "change_log"):
        target.replace(_t(spark, source_dir, name), name)
    target.replace(dumps.latest_rows(lines, schema, DUMPED_KEY, DUMPED_TABLE), DUMPED_TABLE)
    return erasure.erase_deleted_customers(target)


# The rows of the test copy: what the sampled customers own, then what copied rows refer to.
SUBSET_WITH_REFERENCES_SQL = """
WITH sampled AS (SELECT shopper_id FROM shopper WHERE shopper_id % 20 = 0),
o AS (SELECT * FROM shop_order WHERE shopper_id IN (FROM sampled)),
ov AS (SELECT * FROM order_voucher WHERE order_id IN (SELECT order_id FROM o)),
v AS (SELECT * FROM voucher WHERE voucher_id IN (SELECT voucher_id FROM ov)),
s AS (SELECT * FROM shopper WHERE shopper_id IN (
  FROM sampled UNION SELECT shopper_id FROM o UNION SELECT shopper_id FROM v WHERE shopper_id IS NOT NULL)),
f AS (SELECT * FROM storefront WHERE shop_id IN (SELECT shop_id FROM s UNION SELECT shop_id FROM o))
SELECT 'shop_order' AS table_name, CAST(order_id AS BIGINT) AS row_key FROM o
UNION ALL SELECT 'order_voucher', order_voucher_id FROM ov
UNION ALL SELECT 'voucher', voucher_id FROM v
UNION ALL SELECT 'shopper', shopper_id FROM s
UNION ALL SELECT 'storefront', shop_id FROM f
"""


def subset_with_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every twentieth customer, their orders and all rows these refer to; list the copied rows."""
    references = [subset.Reference(child, column, parent) for _, child, column, parent, _ in shop.REFERENCES]
    names = sorted({name for ref in references for name in (ref.child, ref.parent)})
    owned = [subset.Reference("shop_order", "shopper_id", "shopper"), subset.Reference("order_voucher", "order_id", "shop_order")]
    rows = subset.subset_with_references({name: _t(spark, source_dir, name) for name in names}, references, "shopper",
                                         F.col("shopper_id") % SAMPLED_EVERY == 0, owned)
    target = Target.create(spark, "subset")
    for name in names:
        target.replace(rows[name], name)
    copies = [target.read(name) for name in names]
    listed = [copy.select(F.lit(name).alias("table_name"), F.col(copy.columns[0]).cast("long").alias("row_key"))
              for name, copy in zip(names, copies, strict=True)]
    return reduce(DataFrame.unionByName, listed)


def voucher_redemption_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score personal vouchers from July 2024 on by their chance of being redeemed."""
    vouchers = _t(spark, source_dir, "voucher")
    features = propensity.voucher_features(vouchers, _t(spark, source_dir, "shopper"),
                                           _t(spark, source_dir, "shop_order"))
    labels = propensity.redemption_labels(vouchers, _t(spark, source_dir, "order_voucher"))
    return propensity.score_vouchers(features, labels, VOUCHER_CUTOFF)


def shopper_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every shopper with the time from and until which it was valid."""
    return history.shopper_history(_t(spark, source_dir, "shopper"), _t(spark, source_dir, "change_log"))


def masked_customer_copy(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Copy shoppers and orders into a fresh target without personal data; read the shoppers back.

    The same ``secret`` gives the same masks in every run. It defaults to the environment variable
    MASKING_SECRET; if that is unset too, a new random secret is used, so that masks of
    different runs don't match.
    """
    secret = secret or os.environ.get("MASKING_SECRET", "").encode() or secrets.token_bytes(32)
    target = Target.create(spark, "masked_copy")
    target.replace(mask_shoppers(_t(spark, source_dir, "shopper"), secret), "shopper")
    orders = _t(spark, source_dir, "shop_order")
    target.replace(orders.withColumn("gift_message", F.lit(None).cast("string")), "shop_order")
    return target.read("shopper")
