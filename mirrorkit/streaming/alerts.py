"""Alerts for tables whose change feed falls silent.

For each table the stream remembers when it was last heard and sets a timer for an hour later. The
clock is the arrival time of the records, of all tables together, so a timer rings as soon as any
table is heard after it. It needs no further record of the silent table. Restarts and
the way the feed is cut into batches change nothing: progress, times and timers are in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mirrorkit.streaming.sinks import BatchLog, run_available

HOUR_US = 3_600_000_000
# Timers count in milliseconds; records that arrive within one still belong to the same moment.
SAME_MOMENT = "1 millisecond"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

ALERT_SCHEMA = StructType([StructField("source_table", StringType()), StructField("silent_us", LongType())])


class SilenceWatch(StatefulProcessor):
    """Per table: when it was last heard, and whether the silence since then was reported."""

    def __init__(self, silence_us: int):
        self.silence_us = silence_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.heard = handle.getValueState("heard", "at long, reported boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = sorted({int(t) for batch in rows for t in batch["arrival_us"]})
        before = self.heard.get() if self.heard.exists() else None
        last, reported = (int(before[0]), bool(before[1])) if before else (None, False)
        silent = []
        for at in times:
            if last is None or at > last:
                if last is not None and at - last > self.silence_us and not reported:
                    silent.append(last)
                last, reported = at, False
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.heard.update((last, reported))
        if not reported:
            self.handle.registerTimer((last + self.silence_us) // 1000 + 1)
        if silent:  # an empty frame has no text column, which Spark refuses
            yield pd.DataFrame({"source_table": key[0], "silent_us": silent})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, reported = self.heard.get()
        self.heard.update((last, True))
        if not reported:
            yield pd.DataFrame({"source_table": [key[0]], "silent_us": [int(last)]})

    def close(self) -> None:
        pass


def silence_alerts(spark: SparkSession, feed_folder: str, feed_schema, log: BatchLog, checkpoint: str,
                   files_per_batch: int = 1, silence_us: int = HOUR_US) -> None:
    """Watch the change files in ``feed_folder`` not yet read, write alerts to ``log``, then stop.

    Records are expected in order of arrival. An alert for the end of the feed is raised by the first
    record that arrives over two milliseconds after the silence has lasted long enough.
    """
    feed = spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch).parquet(feed_folder)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("arrival_ts"))
    heard = feed.select("source_table", micros.alias("arrival_us"), F.timestamp_micros(micros).alias("arrived")).withWatermark(
        "arrived", SAME_MOMENT)
    alerts = heard.groupBy("source_table").transformWithStateInPandas(
        SilenceWatch(silence_us), ALERT_SCHEMA, "Append", "EventTime")

    # Timers are kept by the RocksDB state store alone.
    previous = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        run_available(alerts.writeStream.outputMode("append").foreachBatch(log.write), checkpoint)
    finally:
        if previous is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, previous)


def read_alerts(spark: SparkSession, log: BatchLog, silence_us: int = HOUR_US) -> DataFrame:
    """``source_table, silent_since, alert_at`` of all alerts raised so far."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return log.read_all(spark, ALERT_SCHEMA).select(
        "source_table", F.timestamp_add("MICROSECOND", F.col("silent_us"), epoch).alias("silent_since"),
        F.timestamp_add("MICROSECOND", F.col("silent_us") + silence_us, epoch).alias("alert_at"))
