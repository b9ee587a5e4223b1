"""Erase the personal data of deleted customers from every copy, with a receipt per customer.

A refresh replaces tables but would keep what the source has only flagged as deleted. Here the
shopper rows, addresses and change records of such customers go; their orders stay for the books, without
the gift message. The copies are written anew, and the replaced versions are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.operators.sinks import Target

RECEIPTS = "erasure_receipts"


def _counted(rows: DataFrame, owner: str, name: str) -> DataFrame:
    return rows.groupBy(F.col(owner).cast("long").alias("shopper_id")).agg(F.count(F.lit(1)).alias(name))


def erase_deleted_customers(target: Target) -> DataFrame:
    """``shopper_id, address_rows, change_rows, gift_messages``: what was erased for whom.

    ``target`` holds copies named ``shopper``, ``shop_order``, ``change_log`` and ``address``. Only
    replaced versions that this ``Target`` object wrote are dropped; versions left by earlier
    processes must be dropped by whoever owns them. A second run erases nothing.
    """
    shoppers, orders, log, addresses = (target.read(n) for n in ("shopper", "shop_order", "change_log", "address"))
    gone = shoppers.where("deleted = 1").select("shopper_id").distinct().checkpoint()
    theirs = log.where("source_table = 'shopper'")
    counts = [_counted(addresses, "id_customer", "address_rows"), _counted(theirs, "row_key", "change_rows"),
              _counted(orders.where("gift_message IS NOT NULL"), "shopper_id", "gift_messages")]
    receipts = gone
    for count in counts:
        receipts = receipts.join(count, "shopper_id", "left")
    # The receipts are counted and stored before anything is erased.
    target.replace(receipts.fillna(0), RECEIPTS)

    def without(rows: DataFrame, owner: str) -> DataFrame:
        return rows.join(gone.withColumnRenamed("shopper_id", "erased_"), F.col(owner) == F.col("erased_"), "left_anti")

    flagged = orders.join(gone.withColumn("erased_", F.lit(True)), "shopper_id", "left")
    kept_message = F.when(F.col("erased_").isNull(), F.col("gift_message")).alias("gift_message")
    kept = {
        "shopper": without(shoppers, "shopper_id"),
        "address": without(addresses, "id_customer"),
        "change_log": without(log.withColumn("owner_", F.when(F.col("source_table") == "shopper", F.col("row_key"))), "owner_").drop("owner_"),
        "shop_order": flagged.select(*[kept_message if c == "gift_message" else F.col(c) for c in orders.columns]),
    }
    for name, rows in kept.items():
        target.replace(rows, name)
        target.keep_latest(name, 1)
    return target.read(RECEIPTS)
