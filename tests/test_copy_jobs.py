"""Copy jobs read back from the target equal their sources."""

from __future__ import annotations

from mirrorkit.plans import copy_jobs
from tests.oracle import assert_same_rows, duck_rows


def test_flagship_matches_sql(spark, sf001):
    got = copy_jobs.copied_shop_revenue(spark, sf001)
    assert_same_rows(got, duck_rows(sf001, copy_jobs.COPIED_SHOP_REVENUE_SQL))
