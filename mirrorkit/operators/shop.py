"""Web-shop reports computed on copied tables.

Each report is a DataFrame plan over the copies; where a plain SQL statement states
the same result, it sits beside the function as ``<NAME>_SQL`` (DuckDB dialect, tables
named as in the source). Aggregations pre-aggregate before their shuffle, so the
guest-checkout account and the site-wide voucher, which hold large shares of the rows,
are reduced to one partial row per task before they reach a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.functions.text import norm_email, strip_ws

MONEY = "decimal(30,6)"


def _valid(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("valid") == 1)


SHOP_REVENUE_DAILY_SQL = """
SELECT shop_id, CAST(date_add AS DATE) AS order_date, COUNT(*) AS orders,
       CAST(SUM(total_paid) AS DECIMAL(30,6)) AS revenue
FROM shop_order WHERE valid = 1
GROUP BY shop_id, CAST(date_add AS DATE)
"""


def shop_revenue_daily(orders: DataFrame) -> DataFrame:
    """Valid orders and revenue per shop and order date; refunds count negatively."""
    return (_valid(orders).groupBy("shop_id", F.to_date("date_add").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_paid").cast(MONEY).alias("revenue")))


PAYMENT_MIX_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', date_add) AS DATE) AS month,
       lower(trim(payment_module)) AS method, COUNT(*) AS orders,
       CAST(SUM(total_paid) AS DECIMAL(30,6)) AS revenue
FROM shop_order WHERE valid = 1
GROUP BY 1, 2
"""


def payment_mix_monthly(orders: DataFrame) -> DataFrame:
    """Valid orders and revenue per month and cleaned payment method."""
    month = F.trunc(F.to_date("date_add"), "month").alias("month")
    method = F.lower(strip_ws(F.col("payment_module"))).alias("method")
    return (_valid(orders).groupBy(month, method)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_paid").cast(MONEY).alias("revenue")))


SHOPPER_ORDER_SUMMARY_SQL = """
SELECT shopper_id, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE valid = 1) AS valid_orders,
       CAST(SUM(total_paid) FILTER (WHERE valid = 1) AS DECIMAL(30,6)) AS spend,
       MIN(date_add) AS first_order_at, MAX(date_add) AS last_order_at
FROM shop_order GROUP BY shopper_id
"""


def shopper_order_summary(orders: DataFrame) -> DataFrame:
    """Per shopper id found in the orders: counts, valid spend, first and last order."""
    is_valid = F.col("valid") == 1
    return orders.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(is_valid, 1)).alias("valid_orders"),
        F.sum(F.when(is_valid, F.col("total_paid"))).cast(MONEY).alias("spend"),
        F.min("date_add").alias("first_order_at"),
        F.max("date_add").alias("last_order_at"),
    )


TOP_SHOPPERS_PER_SHOP_SQL = """
SELECT shop_id, CAST(rnk AS INTEGER) AS rank, shopper_id, spend FROM (
  SELECT shop_id, shopper_id, spend,
         row_number() OVER (PARTITION BY shop_id ORDER BY spend DESC, shopper_id) AS rnk
  FROM (SELECT shop_id, shopper_id, CAST(SUM(total_paid) AS DECIMAL(30,6)) AS spend
        FROM shop_order WHERE valid = 1 AND total_paid IS NOT NULL
        GROUP BY shop_id, shopper_id) s) r
WHERE rnk <= 10
"""


def top_shoppers_per_shop(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shoppers with the highest valid spend per shop, ties by smaller id.

    The row-number filter lets Spark keep only the top ``k`` per shop in each task
    before the shuffle (window group limit), so a large shop is not sorted whole.
    """
    spend = (_valid(orders).where(F.col("total_paid").isNotNull())
             .groupBy("shop_id", "shopper_id")
             .agg(F.sum("total_paid").cast(MONEY).alias("spend")))
    order = Window.partitionBy("shop_id").orderBy(F.col("spend").desc(), F.col("shopper_id"))
    ranked = spend.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "shop_id", F.col("rank").cast("int"), "shopper_id", "spend")


MONTHLY_COHORT_RETENTION_SQL = """
WITH act AS (
  SELECT DISTINCT shopper_id, CAST(date_trunc('month', date_add) AS DATE) AS m
  FROM shop_order WHERE valid = 1),
coh AS (SELECT shopper_id, MIN(m) AS cohort_month FROM act GROUP BY shopper_id),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       COUNT(*) AS shoppers, MAX(s.cohort_size) AS cohort_size
FROM act a JOIN coh c USING (shopper_id) JOIN size s USING (cohort_month)
GROUP BY 1, 2
"""


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Shoppers per first-valid-order month still ordering 0, 1, 2 ... months later."""
    active = (_valid(orders)
              .select("shopper_id", F.trunc(F.to_date("date_add"), "month").alias("m"))
              .distinct())
    first = Window.partitionBy("shopper_id")
    with_cohort = active.withColumn("cohort_month", F.min("m").over(first))
    months = ((F.year("m") - F.year("cohort_month")) * 12
              + F.month("m") - F.month("cohort_month")).cast("int")
    cells = with_cohort.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("shoppers"))
    # Every cohort member is active in month 0, so that cell's count is the cohort size;
    # cells are one row per cohort and month, so the window sees little data.
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("shoppers"))).over(by_cohort)
    return cells.select("cohort_month", "months_since", "shoppers", size.alias("cohort_size"))


NEWSLETTER_OPTIN_BY_SHOP_SQL = """
SELECT f.shop_id, COUNT(s.shopper_id) AS shoppers,
       COUNT(*) FILTER (WHERE s.newsletter = 1) AS newsletter,
       COUNT(*) FILTER (WHERE s.optin = 1) AS optin
FROM storefront f LEFT JOIN shopper s ON s.shop_id = f.shop_id AND s.deleted = 0
GROUP BY f.shop_id
"""


def newsletter_optin_by_shop(storefront: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per storefront shop: live shoppers and how many take the newsletter and offers."""
    live = shoppers.where(F.col("deleted") == 0).groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count(F.when(F.col("newsletter") == 1, 1)).alias("newsletter"),
        F.count(F.when(F.col("optin") == 1, 1)).alias("optin"),
    )
    shops = storefront.select("shop_id").distinct()
    return shops.join(live, "shop_id", "left").select(
        "shop_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ("shoppers", "newsletter", "optin")])


LAPSED_OPTIN_SHOPPERS_SQL = """
SELECT s.shopper_id, lower(trim(s.email)) AS email, o.last_order_at
FROM shopper s
JOIN (SELECT shopper_id, MAX(date_add) AS last_order_at FROM shop_order
      WHERE valid = 1 GROUP BY shopper_id) o USING (shopper_id)
WHERE s.newsletter = 1 AND s.active = 1 AND s.deleted = 0 AND s.is_guest = 0
  AND o.last_order_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
"""


def lapsed_optin_shoppers(shoppers: DataFrame, orders: DataFrame, as_of: str,
                          days: int = 180) -> DataFrame:
    """Subscribed, live, registered shoppers whose last valid order is over ``days`` old."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    last = _valid(orders).groupBy("shopper_id").agg(F.max("date_add").alias("last_order_at"))
    eligible = shoppers.where(
        (F.col("newsletter") == 1) & (F.col("active") == 1) & (F.col("deleted") == 0)
        & (F.col("is_guest") == 0)).select("shopper_id", norm_email(F.col("email")).alias("email"))
    return eligible.join(last, "shopper_id").where(F.col("last_order_at") < cutoff)


SHOPPER_EMAIL_DEDUPE_SQL = """
SELECT lower(trim(email)) AS email_norm, COUNT(*) AS accounts,
       list_sort(list(shopper_id)) AS shopper_ids
FROM shopper GROUP BY 1 HAVING COUNT(*) >= 2
"""


def shopper_email_dedupe(shoppers: DataFrame) -> DataFrame:
    """Emails held by two or more accounts once case and surrounding spaces are ignored."""
    return (shoppers.groupBy(norm_email(F.col("email")).alias("email_norm"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("shopper_id")).alias("shopper_ids"))
            .where(F.col("accounts") >= 2))


# Relations checked by the orphan report: name, child table, child column, parent
# table, parent key.
REFERENCES = [
    ("shopper.shop_id", "shopper", "shop_id", "storefront", "shop_id"),
    ("shop_order.shopper_id", "shop_order", "shopper_id", "shopper", "shopper_id"),
    ("shop_order.shop_id", "shop_order", "shop_id", "storefront", "shop_id"),
    ("voucher.shopper_id", "voucher", "shopper_id", "shopper", "shopper_id"),
    ("order_voucher.order_id", "order_voucher", "order_id", "shop_order", "order_id"),
    ("order_voucher.voucher_id", "order_voucher", "voucher_id", "voucher", "voucher_id"),
]

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, COUNT(c.{col}) AS child_rows, "
    f"COUNT(c.{col}) FILTER (WHERE p.{key} IS NULL) AS orphan_rows "
    f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON c.{col} = p.{key}"
    for rel, child, col, parent, key in REFERENCES
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows with a reference, and those pointing at no parent row."""
    parts = []
    for rel, child, col, parent, key in REFERENCES:
        refs = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n")))
        keys = tables[parent].select(F.col(key).alias("_ref")).distinct().withColumn("_hit", F.lit(1))
        joined = refs.join(keys, "_ref", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("orphan_rows"),
        ).select(F.lit(rel).alias("relation"), "child_rows", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VOUCHER_USAGE_SUMMARY_SQL = """
SELECT v.voucher_id, COALESCE(u.uses, 0) AS uses, COALESCE(u.orders, 0) AS orders,
       CAST(COALESCE(u.value_total, 0) AS DECIMAL(30,6)) AS value_total,
       COALESCE(u.uses, 0) > v.quantity AS over_limit
FROM voucher v LEFT JOIN (
  SELECT voucher_id, COUNT(*) AS uses, COUNT(DISTINCT order_id) AS orders,
         SUM(value) AS value_total
  FROM order_voucher GROUP BY voucher_id) u USING (voucher_id)
"""


def voucher_usage_summary(vouchers: DataFrame, applied: DataFrame) -> DataFrame:
    """Per voucher: applications, distinct orders, total discount, and over-limit use."""
    usage = applied.groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("value").alias("value_total"),
    )
    joined = vouchers.select("voucher_id", "quantity").join(usage, "voucher_id", "left")
    uses = F.coalesce(F.col("uses"), F.lit(0)).cast("long")
    return joined.select(
        "voucher_id", uses.alias("uses"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("value_total"), F.lit(0)).cast(MONEY).alias("value_total"),
        F.coalesce(uses > F.col("quantity"), F.lit(False)).alias("over_limit"),
    )


ORDER_VOUCHER_REPEATS_SQL = """
SELECT order_id, voucher_id, COUNT(*) AS applications,
       CAST(SUM(value) AS DECIMAL(30,6)) AS value_total
FROM order_voucher GROUP BY order_id, voucher_id HAVING COUNT(*) >= 2
"""


def order_voucher_repeats(applied: DataFrame) -> DataFrame:
    """Order and voucher pairs applied more than once."""
    return (applied.groupBy("order_id", "voucher_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.sum("value").cast(MONEY).alias("value_total"))
            .where(F.col("applications") >= 2))


SHARED_ORDER_REFERENCES_SQL = """
SELECT reference, COUNT(*) AS orders, COUNT(DISTINCT shopper_id) AS shoppers,
       list_sort(list(order_id)) AS order_ids
FROM shop_order GROUP BY reference HAVING COUNT(*) >= 2
"""


def shared_order_references(orders: DataFrame) -> DataFrame:
    """Order references held by two or more orders, as when a checkout is split."""
    return (orders.groupBy("reference")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("shopper_id").alias("shoppers"),
                 F.sort_array(F.collect_list("order_id")).alias("order_ids"))
            .where(F.col("orders") >= 2))
