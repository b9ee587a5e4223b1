"""Source endpoints: where tables are read from.

A source hands out whole tables as lazy DataFrames. Reading never locks or changes the
source: Parquet and catalog reads are snapshot reads of files, and JDBC reads are plain
``SELECT`` statements (see :mod:`mirrorkit.sources.jdbc`). A missing table is an error,
never an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mirrorkit.functions.names import check_name, quote_ident


class MissingTable(LookupError):
    """Raised when a source has no table of the requested name."""


@dataclass
class ParquetSource:
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of part files)."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{check_name(name)}.parquet"

    def read(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            raise MissingTable(f"no source table {name!r} under {self.root}") from exc

    def exists(self, name: str) -> bool:
        try:
            self.read(name)
        except MissingTable:
            return False
        return True


@dataclass
class CatalogSource:
    """Tables of one Spark catalog namespace."""

    spark: SparkSession
    namespace: str

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTable(f"no table {name!r} in namespace {self.namespace}")
        return self.spark.table(quote_ident(self.namespace, name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{check_name(name)}")


def scan_table(source, name: str) -> DataFrame:
    """Every row and column of a source table, with its names, types and order."""
    return source.read(name)
