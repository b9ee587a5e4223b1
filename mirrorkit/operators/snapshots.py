"""Full copies stored in one folder per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.operators.sinks import Target, WriteResult

MONTH_COLUMN = "order_month"


def replace_by_month(target: Target, df: DataFrame, name: str, time_column: str,
                     month_column: str = MONTH_COLUMN) -> WriteResult:
    """Replace ``name`` with ``df``, stored in one sub-folder per ``YYYY-MM`` of ``time_column``.

    Every copy gets a folder of its own and is published once it is complete, so no month of
    an earlier copy survives and a failed write leaves the earlier copy readable. Rows are
    clustered by month before the write so each task writes few month folders; the rebalance
    hint lets adaptive execution split a month that holds most of the rows.
    """
    month = F.date_format(F.col(time_column), "yyyy-MM")
    out = df.withColumn(month_column, month).hint("rebalance", month_column)
    version, rows = target.stage(out, name, partition_by=[month_column])
    target.publish(name, version)
    return WriteResult(name, version, rows)
