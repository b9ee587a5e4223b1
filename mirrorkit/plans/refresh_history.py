"""Refresh all groups of a schedule and keep a lasting history of every table refresh."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.functions.names import UnsafeTableName
from mirrorkit.operators.sinks import Target
from mirrorkit.plans.sync import SyncResult, sync_group
from mirrorkit.sources.tables import MissingTable, ParquetSource

HISTORY_TABLE = "refresh_history"
HISTORY_SCHEMA = ("run_no int, group_name string, table_name string, source_rows bigint, target_rows bigint, "
                  "started_at timestamp_ntz, ended_at timestamp_ntz")


def refresh_all_groups(spark: SparkSession, source, target: Target, schedule: DataFrame) -> dict[str, str]:
    """Refresh every group by name, enabled or not; return the groups that failed, with why.

    Each refreshed table is added to the history at once, under a run number one above the last.
    A group stops at its first bad or unknown table name; the groups after it still run.
    """
    if not target.exists(HISTORY_TABLE):
        target.replace(spark.createDataFrame([], HISTORY_SCHEMA), HISTORY_TABLE)
    run_no = (target.read(HISTORY_TABLE).agg(F.max("run_no")).first()[0] or 0) + 1
    failed = {}
    for group in [r["group_name"] for r in schedule.select("group_name").distinct().orderBy("group_name").collect()]:
        def record(result: SyncResult, started: datetime, group: str = group) -> None:
            times = [t.replace(tzinfo=None) for t in (started, datetime.now(UTC))]
            row = (run_no, group, result.table_name, result.source_rows, result.target_rows, *times)
            target.append(spark.createDataFrame([row], HISTORY_SCHEMA), HISTORY_TABLE)

        try:
            sync_group(spark, source, target, schedule, group, record)
        except (UnsafeTableName, MissingTable) as error:
            failed[group] = str(error)
    return failed


def refresh_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole schedule twice into a fresh target; one row per run, group and table."""
    source = ParquetSource(spark, source_dir)
    target = Target.create(spark, "refresh_history")
    for _ in range(2):
        refresh_all_groups(spark, source, target, source.read("refresh_schedule"))
    return target.read(HISTORY_TABLE)
