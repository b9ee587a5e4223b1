"""Change feeds as streams: continuous apply to a keyed copy, and windowed counts.

Apply: each micro-batch is reduced to the last change per key, compared with the
version stored for that key in the copy, and only newer changes are merged. Deleted
keys stay as hidden markers with their version, so a late, older change can neither
resurrect nor overwrite them; a redelivered change is never newer than itself. The
outcome therefore does not depend on batching, arrival order or restarts.

Windowed counts: hourly windows of commit time, counting a change when its earliest
copy arrives before the window's end plus one hour; copies are records of one change id,
table and window. Records arrive in arrival order,
so a watermark of two hours on the window's closing time never drops a record that
still counts, and it lets Spark drop the state of windows once they are closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mirrorkit.operators.changes import latest_changes
from mirrorkit.operators.merge import KeyedTable
from mirrorkit.streaming.sinks import BatchLog, run_available

VERSION_COLUMNS = ["_commit_ts", "_change_id", "_deleted"]
HOUR_US = 3_600_000_000


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def versioned_copy(copy: KeyedTable, base: DataFrame, columns: list[str]) -> None:
    """Create the keyed copy from ``base`` with empty versions and no deletions."""
    rows = base.select(*columns).withColumns({
        "_commit_ts": F.lit(None).cast("timestamp_ntz"),
        "_change_id": F.lit(None).cast("long"),
        "_deleted": F.lit(False),
    })
    copy.create(rows, visible=columns, where="NOT _deleted")


def merge_change_batch(copy: KeyedTable, batch: DataFrame, source_table: str,
                       image_schema: str, columns: list[str]) -> int:
    """Merge the changes of one batch that are newer than the copy's versions.

    Only the key buckets that the batch touches are read.
    """
    key = copy.key
    latest = latest_changes(batch, source_table)
    current = copy.stored_near(latest.select(F.col("row_key").alias(key))).select(F.col(key).alias("row_key"), "_commit_ts", "_change_id")
    joined = latest.join(current, "row_key", "left")
    newer = joined.where(
        (F.col("_commit_ts").isNull() & F.col("_change_id").isNull())
        | (F.struct("commit_ts", "change_id") > F.struct("_commit_ts", "_change_id")))
    img = F.from_json("row_image", image_schema)
    deleted = F.col("op") == "DELETE"
    out = []
    for c in columns:
        if c == key:
            out.append(F.col("row_key").alias(c))
        elif c == "date_upd":
            out.append(F.when(~deleted, img[c].cast("timestamp_ntz")).alias(c))
        else:
            out.append(F.when(~deleted, img[c]).alias(c))
    rows = newer.select(*out, F.col("commit_ts").alias("_commit_ts"),
                        F.col("change_id").alias("_change_id"), deleted.alias("_deleted"))
    return copy.merge(upserts=rows)


def apply_change_stream(spark: SparkSession, feed_folder: str, feed_schema, copy: KeyedTable,
                        source_table: str, image_schema: str, columns: list[str],
                        checkpoint: str, files_per_batch: int = 1) -> None:
    """Apply every change file in ``feed_folder`` not yet processed, then stop."""
    feed = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed_folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_change_batch(copy, batch, source_table, image_schema, columns)

    run_available(feed.writeStream.foreachBatch(each), checkpoint)


def _delay(disorder: str) -> str:
    """Watermark delay: the two hours a window stays open plus the allowed disorder."""
    return f"2 hours {disorder}".strip()


def _micros(ts: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


COUNTS_SCHEMA = StructType([StructField("source_table", StringType()),
                            StructField("close_us", LongType()),
                            StructField("changes", LongType())])


def windowed_change_counts(spark: SparkSession, feed_folder: str, feed_schema, log: BatchLog,
                           checkpoint: str, files_per_batch: int = 1,
                           disorder: str = "0 seconds") -> None:
    """Count changes per table and commit hour as they stream in; results go to ``log``.

    Records are expected in arrival order; ``disorder`` is how far, in arrival time, a
    record may come after records that arrived later than it. It widens the watermark,
    and so the time a closed window's state is kept.
    """
    feed = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed_folder))
    start = F.floor(_micros(F.col("commit_ts")) / HOUR_US) * HOUR_US
    close = start + 2 * HOUR_US
    counted = (feed.withColumn("close_us", close.cast("long"))
               .where(_micros(F.col("arrival_ts")) < F.col("close_us"))
               .withColumn("close_ts", F.timestamp_micros("close_us"))
               .withWatermark("close_ts", _delay(disorder))
               .dropDuplicates(["change_id", "source_table", "close_ts"])
               .groupBy("source_table", "close_ts")
               .agg(F.count(F.lit(1)).alias("changes")))

    def each(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("source_table", F.unix_micros("close_ts").alias("close_us"),
                               "changes"), batch_id)

    run_available(counted.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def read_window_counts(spark: SparkSession, log: BatchLog) -> DataFrame:
    """``source_table, window_start, changes`` from the stream's output log."""
    latest = log.read_latest(spark, COUNTS_SCHEMA, ["source_table", "close_us"])
    start = F.timestamp_add("MICROSECOND", F.col("close_us") - 2 * HOUR_US, _epoch())
    return latest.select("source_table", start.alias("window_start"), "changes")
