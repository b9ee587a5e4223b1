"""Alerts for silent tables, on feeds whose rows are made up here."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from mirrorkit.streaming.alerts import read_alerts, silence_alerts
from mirrorkit.streaming.sinks import BatchLog
from tests.oracle import assert_same_rows

START = datetime(2024, 9, 3)
SCHEMA = "source_table string, arrival_ts timestamp_ntz"


@pytest.mark.parametrize("late", [(), (200,)])
def test_batches_in_which_no_table_falls_silent(spark, tmp_path, late):
    batches = [[("shopper", 0), ("shop_order", 10), ("shopper", 50)], [("shop_order", 60), ("shopper", 70)],
               [("shopper", minute) for minute in late]]
    log, feed = BatchLog(str(tmp_path / "alerts")), str(tmp_path / "feed")
    for batch in batches:
        rows = [(table, START + timedelta(minutes=minute)) for table, minute in batch]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        silence_alerts(spark, feed, spark.read.parquet(feed).schema, log, str(tmp_path / "checkpoint"))
    want = [(table, START + timedelta(minutes=last), START + timedelta(minutes=last + 60))
            for table, last in (("shop_order", 60), ("shopper", 70)) if late]
    assert_same_rows(read_alerts(spark, log), want)
