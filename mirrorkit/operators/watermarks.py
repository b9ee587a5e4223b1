"""Stored high-water marks of incremental copies.

Marks are appended to a small table in the target with a running number; the highest wins.
A mark is saved only after the write it covers has committed, so a failed run leaves
the previous mark in place and the next run copies the same rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from mirrorkit.functions.names import quote_ident
from mirrorkit.operators.sinks import Target

WATERMARK_TABLE = "_watermarks"


@dataclass
class WatermarkStore:
    target: Target

    def _table(self) -> str:
        return quote_ident(self.target.namespace, WATERMARK_TABLE)

    def save(self, name: str, mark: str) -> None:
        row = self.target.spark.createDataFrame(
            [(name, mark, self._last_number() + 1)], "name string, mark string, mark_no long").withColumn(
            "saved_at", F.current_timestamp())
        mode = "append" if self.target.exists(WATERMARK_TABLE) else "errorifexists"
        row.write.format("parquet").mode(mode).saveAsTable(self._table())

    def _last_number(self) -> int:
        if not self.target.exists(WATERMARK_TABLE):
            return 0
        return self.target.spark.table(self._table()).agg(F.max("mark_no")).first()[0] or 0

    def load(self, name: str) -> str | None:
        if not self.target.exists(WATERMARK_TABLE):
            return None
        last = (self.target.spark.table(self._table()).where(F.col("name") == name)
                .orderBy(F.col("mark_no").desc()).first())
        return None if last is None else last["mark"]
