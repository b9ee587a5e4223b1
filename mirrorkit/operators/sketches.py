"""Estimates with stated error bounds, from bounded-memory summaries.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), one register set per group;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), which return values
  that occur in the data;
* heavy hitters: Misra-Gries summaries built per partition over Arrow batches and
  merged by key. A summary of ``k`` counters undercounts an item by at most
  ``n / (k + 1)``, and merging summaries adds their errors, so the merged estimate of
  every item is within ``N / (k + 1)`` of its true count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from mirrorkit.functions.text import norm_email


def approx_distinct_emails_per_shop(shoppers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised emails per shop (relative standard deviation ``rsd``)."""
    return shoppers.groupBy("shop_id").agg(
        F.approx_count_distinct(norm_email(F.col("email")), rsd).cast("long").alias("approx_emails"))


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of valid order totals per shop (rank error 1/accuracy)."""
    valid = orders.where((F.col("valid") == 1) & F.col("total_paid").isNotNull())
    q = F.percentile_approx(F.col("total_paid").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("shop_id").agg(q.alias("_q")).select(
        "shop_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Per-partition Misra-Gries summaries: ``item, est, rows`` (one ``rows`` row per task)."""
    dtype: DataType = df.schema[column].dataType
    k = int(counters)

    def summarize(frames):
        import pandas as pd

        summary = pd.Series(dtype="float64")
        rows = 0
        for pdf in frames:
            rows += len(pdf)
            counts = pdf[column].dropna().value_counts()
            summary = summary.add(counts.astype("float64"), fill_value=0.0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"item": summary.index, "est": summary.to_numpy().astype("int64"),
                            "rows": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "rows": [rows]})])

    schema = f"item {dtype.simpleString()}, est long, rows long"
    return df.select(column).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all rows, with counts within ``error`` of N.

    Items whose true share is below ``support - error`` are never reported. The data is
    read once; the merged summary is checkpointed to the shared folder before its
    total is read.
    """
    k = math.ceil(2.0 / error)
    summaries = misra_gries(df, column, k)
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows"))
    merged = merged.checkpoint(eager=True)
    total = merged.where(F.col("item").isNull()).select("rows").first()
    n = int(total["rows"]) if total else 0
    slack = n / (k + 1)
    threshold = support * n - slack
    return merged.where(F.col("item").isNotNull() & (F.col("est") >= F.lit(threshold))).select(
        F.col("item").alias(column), F.col("est"))
