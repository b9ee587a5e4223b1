"""Relational databases through Spark's JDBC source and catalog.

Reads run as parallel range scans on a numeric column: the bounds only spread rows over
tasks, they never filter, and rows whose column is null go to the first range. Writes
load a staging table, one transaction per task, and then swap it in under the table's
name through Spark's JDBC table catalog, so a failed load leaves the previous table as
it was. Connections are opened by the executors; no row passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorkit.functions.names import check_name
from mirrorkit.session import new_run_id

JDBC_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass
class JdbcEndpoint:
    """A database reached by URL; ``properties`` carry user, password and driver."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    catalog: str = "mk_jdbc"

    def options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}

    def register_catalog(self) -> str:
        """Expose the database as a Spark catalog, for DDL such as renames and drops."""
        prefix = f"spark.sql.catalog.{self.catalog}"
        self.spark.conf.set(prefix, JDBC_CATALOG_CLASS)
        for k, v in self.options().items():
            self.spark.conf.set(f"{prefix}.{k}", v)
        return self.catalog


def scan_jdbc(endpoint: JdbcEndpoint, table: str, partition_column: str, partitions: int,
              schema: StructType | None = None, lower: int | None = None,
              upper: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``partition_column``.

    Bounds default to the column's smallest and largest value, read with one small
    aggregate query. Values are cast to ``schema`` when it is given. Each task fetches
    ``fetch_size`` rows at a time; MySQL's driver honours that only with
    ``useCursorFetch=true`` in the URL, and otherwise loads a task's whole range at once.
    """
    check_name(table)
    check_name(partition_column)
    spark = endpoint.spark
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(**endpoint.options())
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                   f"MAX({partition_column}) AS hi FROM {table}")
                  .load().first())
        lower = int(bounds["lo"]) if bounds["lo"] is not None else 0
        upper = int(bounds["hi"]) if bounds["hi"] is not None else 0
    df = (spark.read.format("jdbc").options(**endpoint.options())
          .option("dbtable", table).option("partitionColumn", partition_column)
          .option("lowerBound", str(lower)).option("upperBound", str(max(upper, lower + 1)))
          .option("numPartitions", str(max(1, partitions)))
          .option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true").load())
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, endpoint: JdbcEndpoint, table: str, batch_size: int = 10_000,
               partitions: int | None = None, isolation: str = "READ_COMMITTED") -> str:
    """Replace ``table`` with the rows of ``df``: load a staging table, then swap it in.

    Each task inserts its rows in batches inside one transaction. Nested columns have
    no JDBC type and are written as JSON text. Returns the staging table's name.
    """
    check_name(table)
    stage = f"{table}__stage_{new_run_id()}"
    cols = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        cols.append(F.to_json(F.col(f.name)).alias(f.name) if kind in ("array", "map", "struct")
                    else F.col(f.name))
    out = df.select(*cols)
    if partitions:
        out = out.repartition(partitions)
    (out.write.format("jdbc").options(**endpoint.options()).option("dbtable", stage)
     .option("batchsize", str(batch_size)).option("isolationLevel", isolation)
     .mode("errorifexists").save())
    catalog = endpoint.register_catalog()
    spark = df.sparkSession
    old = f"{table}__old_{new_run_id()}"
    exists = spark.catalog.tableExists(f"{catalog}.{table}")
    if exists:
        spark.sql(f"ALTER TABLE {catalog}.{table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {catalog}.{stage} RENAME TO {table}")
    if exists:
        spark.sql(f"DROP TABLE {catalog}.{old}")
    return stage
