"""Restated revenue: old and new figures against the whole report before and after the changes."""

from __future__ import annotations

import pytest

from mirrorkit.operators import changes
from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.shop import shop_revenue_daily
from mirrorkit.operators.sinks import Target
from mirrorkit.plans import change_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_restated_days_lead_from_the_old_report_to_the_new_one(spark, request, folder):
    path, target = request.getfixturevalue(folder), Target.create(spark, "restated")
    orders, log = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("shop_order", "change_log"))
    applied = changes.apply_latest(orders, changes.latest_changes(log, "shop_order"), "order_id", changes.ORDER_IMAGE_SCHEMA,
                                   ["order_id", "valid", "total_paid"], changes.ORDER_TYPES)
    now = shop_revenue_daily(orders.drop("valid", "total_paid").join(applied, "order_id"))
    old, new = ({(r.shop_id, r.order_date): (r.orders, r.revenue) for r in report.collect()}
                for report in (shop_revenue_daily(orders), now))
    want = {(*day, *old.get(day, (0, None)), *new.get(day, (0, None))) for day in old.keys() | new.keys() if old.get(day) != new.get(day)}
    got = change_jobs.restated_shop_revenue(spark, path, target).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
    assert sync_report(now, target.read("shop_revenue_daily"), "report").first()["in_sync"]
