"""Correct reported daily revenue after late changes to the orders behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.operators import changes
from mirrorkit.operators.shop import shop_revenue_daily
from mirrorkit.operators.sinks import Target

DAY = ["shop_id", "order_date"]


def restated_days(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Shop days whose number of valid orders or revenue changes once ``log`` is applied to ``orders``.

    Only the days of changed orders are computed again. Orders that are new in the feed have no
    shop or date there and are left out. A day without valid orders has 0 orders and no revenue.
    """
    latest = changes.latest_changes(log, "shop_order").checkpoint()
    keys = latest.select(F.col("row_key").alias("order_id"))
    dated = orders.withColumn("order_date", F.to_date("date_add"))
    days = dated.join(keys, "order_id", "left_semi").select(*DAY).distinct()
    before = dated.join(days, DAY, "left_semi").drop("order_date")
    images = changes.image_rows(latest, "order_id", changes.ORDER_IMAGE_SCHEMA, ["order_id", "valid", "total_paid"], changes.ORDER_TYPES)
    changed = before.drop("valid", "total_paid").join(images, "order_id")
    after = before.join(keys, "order_id", "left_anti").unionByName(changed)

    def figures(rows: DataFrame, when: str) -> DataFrame:
        return shop_revenue_daily(rows).withColumnsRenamed({"orders": f"orders_{when}", "revenue": f"revenue_{when}"})

    both = figures(before, "before").join(figures(after, "after"), DAY, "full")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("orders_before", "orders_after")}
    differ = (F.col("orders_before") != F.col("orders_after")) | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    return both.withColumns(counts).where(differ).select(*DAY, "orders_before", "revenue_before", "orders_after", "revenue_after")


def restate(target: Target, name: str, restated: DataFrame) -> None:
    """Put restated figures into the daily revenue table ``name``; days without valid orders leave it."""
    reported = target.read(name)
    new = restated.where("orders_after > 0").select(*DAY, F.col("orders_after").alias("orders"), F.col("revenue_after").alias("revenue"))
    target.replace(reported.join(restated, DAY, "left_anti").unionByName(new), name)
