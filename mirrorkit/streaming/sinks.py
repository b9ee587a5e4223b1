"""Exactly-once output for micro-batch streams.

``BatchLog`` writes each micro-batch into its own folder named by the batch id, with
overwrite, so a batch that Spark re-runs after a failure replaces its own earlier output
instead of adding to it. Readers take either every row (append streams) or the latest
row per key (update streams, where each batch re-emits the running value of the keys
it touched).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


@dataclass
class BatchLog:
    """Per-batch output folders under ``folder``."""

    folder: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/{BATCH}={int(batch_id)}")

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Every row written by every batch."""
        full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
        try:
            return spark.read.schema(full).parquet(self.folder).drop(BATCH)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # no batch has been written yet
                raise
            return spark.createDataFrame([], schema)

    def read_latest(self, spark: SparkSession, schema: StructType, keys: list[str]) -> DataFrame:
        """For each key, the row written by the latest batch that touched it."""
        full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
        rows = spark.read.schema(full).parquet(self.folder)
        values = [f.name for f in schema.fields if f.name not in keys]
        last = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_v"))
        return last.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run starts where this one ended."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
