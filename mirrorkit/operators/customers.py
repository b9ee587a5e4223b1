"""The customer master: one row per person, with what is known from all of their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.text import norm_email
from mirrorkit.operators.shop import MONEY, shopper_order_summary


def customer_master(shoppers: DataFrame, groups: DataFrame, addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per group of accounts: names, current address and orders of one person.

    ``groups`` gives each ``shopper_id`` its ``group_id``. Names and email come from the account
    updated last, ties to the smallest id; country and city from the active address updated last,
    ties to the largest id. Missing update times count as oldest. Orders of all accounts count
    together. Orders and addresses of unknown accounts belong to nobody and are left out.

    Addresses and orders are reduced to one row per account before they meet the groups, so
    an account with a large share of the orders costs no more than any other.
    """
    # Of equal times the greatest value wins, so ids are negated where the smallest should.
    latest_account = F.max(F.struct("date_upd", -F.col("shopper_id"), "email", "first_name", "last_name"))
    people = shoppers.join(groups, "shopper_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("accounts"), latest_account.alias("account"))

    latest_address = F.max(F.struct("date_upd", "id_address", "iso_country", "city"))
    current = addresses.where("active = 1 AND deleted = 0").groupBy(F.col("id_customer").alias("shopper_id")).agg(
        latest_address.alias("address"))
    current = current.join(groups, "shopper_id").groupBy("group_id").agg(F.max("address").alias("address"))

    bought = shopper_order_summary(orders).join(groups, "shopper_id").groupBy("group_id").agg(
        F.sum("valid_orders").alias("valid_orders"), F.sum("spend").cast(MONEY).alias("spend"),
        F.max("last_order_at").alias("last_order_at"))

    return people.join(current, "group_id", "left").join(bought, "group_id", "left").select(
        "group_id", "accounts", norm_email(F.col("account.email")).alias("email"), "account.first_name", "account.last_name",
        "address.iso_country", "address.city", F.coalesce("valid_orders", F.lit(0)).cast("long").alias("valid_orders"),
        "spend", "last_order_at")
