"""Which owners redeem their personal vouchers: a model trained on older vouchers.

Features come from the voucher (discount, free shipping, validity length, limits), its
owner (newsletter, offers, guest, live account, account age at the voucher's start)
and the owner's orders (orders, valid orders, valid spend). The label is whether any
applied-voucher row names the voucher; only vouchers that started before the cutoff
contribute labels, so newer vouchers are scored without their own outcome. A logistic
regression from Spark ML is fitted on standardised features; it is deterministic for
the same inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "reduction_percent", "reduction_amount", "free_shipping", "valid_days", "quantity",
    "quantity_per_user", "voucher_active", "newsletter", "optin", "is_guest", "owner_active",
    "owner_deleted", "account_days", "orders", "valid_orders", "valid_spend",
]


def _days(start: F.Column, end: F.Column) -> F.Column:
    return F.datediff(F.to_date(end), F.to_date(start)).cast("double")


def voucher_features(vouchers: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per personal voucher: ``voucher_id, date_from`` and the model features."""
    personal = vouchers.where(F.col("shopper_id").isNotNull())
    owner = shoppers.groupBy("shopper_id").agg(
        F.max("newsletter").alias("newsletter"), F.max("optin").alias("optin"),
        F.max("is_guest").alias("is_guest"), F.max("active").alias("owner_active"),
        F.max("deleted").alias("owner_deleted"), F.min("date_add").alias("owner_since"))
    history = orders.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("valid") == 1, 1)).alias("valid_orders"),
        F.sum(F.when(F.col("valid") == 1, F.col("total_paid"))).cast("double").alias("valid_spend"))
    joined = personal.join(owner, "shopper_id", "left").join(history, "shopper_id", "left")
    cols = {
        "reduction_percent": F.col("reduction_percent").cast("double"),
        "reduction_amount": F.col("reduction_amount").cast("double"),
        "free_shipping": F.col("free_shipping").cast("double"),
        "valid_days": _days(F.col("date_from"), F.col("date_to")),
        "quantity": F.col("quantity").cast("double"),
        "quantity_per_user": F.col("quantity_per_user").cast("double"),
        "voucher_active": F.col("active").cast("double"),
        "newsletter": F.col("newsletter").cast("double"),
        "optin": F.col("optin").cast("double"),
        "is_guest": F.col("is_guest").cast("double"),
        "owner_active": F.col("owner_active").cast("double"),
        "owner_deleted": F.col("owner_deleted").cast("double"),
        "account_days": _days(F.col("owner_since"), F.col("date_from")),
        "orders": F.col("orders").cast("double"),
        "valid_orders": F.col("valid_orders").cast("double"),
        "valid_spend": F.col("valid_spend"),
    }
    return joined.select("voucher_id", "date_from",
                         *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in cols.items()])


def redemption_labels(vouchers: DataFrame, applied: DataFrame) -> DataFrame:
    """``voucher_id, label``: 1 when any applied-voucher row names the voucher."""
    used = applied.select("voucher_id").distinct().withColumn("label", F.lit(1.0))
    return vouchers.select("voucher_id").join(used, "voucher_id", "left").select(
        "voucher_id", F.coalesce("label", F.lit(0.0)).alias("label"))


def score_vouchers(features: DataFrame, labels: DataFrame, cutoff: str) -> DataFrame:
    """Train on vouchers starting before ``cutoff``; score those starting on or after it.

    The fitted means, scales and coefficients (one number per feature) are turned into
    a column expression, so scoring runs as generated code next to the scan.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    train = features.where(F.col("date_from") < start).join(labels, "voucher_id")
    scored = features.where(F.col("date_from") >= start)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=200),
    ]).fit(train)
    scaler, model = fitted.stages[1], fitted.stages[2]
    means, scales = scaler.mean.toArray(), scaler.std.toArray()
    weights = model.coefficients.toArray()
    margin = F.lit(float(model.intercept))
    for name, mu, sd, w in zip(FEATURES, means, scales, weights):
        if sd > 0:
            margin = margin + F.lit(float(w / sd)) * (F.col(name) - F.lit(float(mu)))
    return scored.select("voucher_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score"))
