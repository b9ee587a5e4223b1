"""Shop reports equal the SQL that states them, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from mirrorkit.operators import shop
from mirrorkit.plans import shop_jobs
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (shop_jobs.shop_revenue_daily, shop.SHOP_REVENUE_DAILY_SQL),
    (shop_jobs.payment_mix_monthly, shop.PAYMENT_MIX_MONTHLY_SQL),
    (shop_jobs.shopper_order_summary, shop.SHOPPER_ORDER_SUMMARY_SQL),
    (shop_jobs.top_shoppers_per_shop, shop.TOP_SHOPPERS_PER_SHOP_SQL),
    (shop_jobs.monthly_cohort_retention, shop.MONTHLY_COHORT_RETENTION_SQL),
    (shop_jobs.newsletter_optin_by_shop, shop.NEWSLETTER_OPTIN_BY_SHOP_SQL),
    (shop_jobs.lapsed_optin_shoppers, shop.LAPSED_OPTIN_SHOPPERS_SQL),
    (shop_jobs.shopper_email_dedupe, shop.SHOPPER_EMAIL_DEDUPE_SQL),
    (shop_jobs.orphan_references, shop.ORPHAN_REFERENCES_SQL),
    (shop_jobs.voucher_usage_summary, shop.VOUCHER_USAGE_SUMMARY_SQL),
    (shop_jobs.order_voucher_repeats, shop.ORDER_VOUCHER_REPEATS_SQL),
    (shop_jobs.shared_order_references, shop.SHARED_ORDER_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_rows(path, sql))


def test_cohort_month_zero_is_whole_cohort(spark, sf001):
    rows = shop_jobs.monthly_cohort_retention(spark, sf001).where("months_since = 0").collect()
    assert rows and all(r["shoppers"] == r["cohort_size"] for r in rows)


def test_top_shoppers_at_most_ten_per_shop(spark, sf001):
    df = shop_jobs.top_shoppers_per_shop(spark, sf001)
    assert max(r[0] for r in df.groupBy("shop_id").count().select("count").collect()) <= 10
