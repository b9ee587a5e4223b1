"""Daily valid-order revenue per shop, kept up to date while orders stream in.

The running aggregate is kept in the stream's state and emitted in update mode: every
micro-batch re-emits the totals of the shop days it touched, so a back-dated order that
arrives late updates its earlier day. The latest emitted row per shop day is the result.
State holds one row per shop and day, which grows with the calendar, not with orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StructField, StructType

from mirrorkit.streaming.sinks import BatchLog, run_available

REVENUE_SCHEMA = StructType([
    StructField("shop_id", IntegerType()), StructField("order_date", DateType()),
    StructField("orders", LongType()), StructField("revenue", DecimalType(30, 6)),
])


def shop_revenue_stream(spark: SparkSession, folder: str, order_schema, log: BatchLog,
                        checkpoint: str, files_per_batch: int = 1) -> None:
    """Fold every order file in ``folder`` not seen before into the daily totals."""
    orders = (spark.readStream.schema(order_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(folder))
    totals = (orders.where(F.col("valid") == 1)
              .groupBy("shop_id", F.to_date("date_add").alias("order_date"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum("total_paid").cast("decimal(30,6)").alias("revenue")))

    def each(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def read_shop_revenue(spark: SparkSession, log: BatchLog) -> DataFrame:
    return log.read_latest(spark, REVENUE_SCHEMA, ["shop_id", "order_date"])
