"""Export tables as SQL dump text that MySQL can replay and ``read_dump`` can load.

A dump is a folder with three parts:

* ``ddl/``: header, ``DROP TABLE`` and ``CREATE TABLE`` lines (left out for data-only
  dumps),
* ``data/``: one multi-row ``INSERT`` per line, written by the tasks in parallel,
* ``schema/``: the Spark schema as JSON, so the dump loads back with its exact types.

Rows are turned into literals in the JVM. Grouping rows into multi-row statements is
sequential within a partition, so it runs as a per-partition pandas step that holds at
most one statement's rows; no shuffle is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from mirrorkit.functions.literals import tuple_text
from mirrorkit.functions.names import check_name
from mirrorkit.sources.dumps import decode_rows, read_dump_lines


def mysql_type(dtype: DataType) -> str:
    """The MySQL column type that holds values of a Spark type."""
    if isinstance(dtype, LongType):
        return "bigint"
    if isinstance(dtype, IntegerType):
        return "int"
    if isinstance(dtype, ShortType):
        return "smallint"
    if isinstance(dtype, ByteType):
        return "tinyint"
    if isinstance(dtype, BooleanType):
        return "tinyint(1)"
    if isinstance(dtype, DecimalType):
        return f"decimal({dtype.precision},{dtype.scale})"
    if isinstance(dtype, DoubleType):
        return "double"
    if isinstance(dtype, FloatType):
        return "float"
    if isinstance(dtype, DateType):
        return "date"
    if isinstance(dtype, TimestampNTZType):
        return "datetime(6)"
    if isinstance(dtype, TimestampType):
        return "timestamp(6)"
    if isinstance(dtype, BinaryType):
        return "longblob"
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return "json"
    if isinstance(dtype, StringType):
        return "longtext"
    return "longtext"


def ddl_lines(schema: StructType, table: str) -> list[str]:
    cols = [f"  `{f.name}` {mysql_type(f.dataType)}{'' if f.nullable else ' NOT NULL'}"
            for f in schema.fields]
    body = [c + ("," if i < len(cols) - 1 else "") for i, c in enumerate(cols)]
    return ([f"DROP TABLE IF EXISTS `{table}`;", f"CREATE TABLE `{table}` ("]
            + body + [") ENGINE=InnoDB DEFAULT CHARSET=utf8mb4;"])


def insert_lines(df: DataFrame, table: str, rows_per_insert: int = 1000) -> DataFrame:
    """One ``INSERT INTO `table` VALUES (...),(...);`` line per batch of rows."""
    check_name(table)
    if rows_per_insert < 1:
        raise ValueError("rows_per_insert must be positive")
    prefix = f"INSERT INTO `{table}` VALUES "
    tuples = df.select(tuple_text([(f.name, f.dataType) for f in df.schema.fields]).alias("t"))
    if rows_per_insert == 1:
        return tuples.select(F.concat(F.lit(prefix), F.col("t"), F.lit(";")).alias("line"))

    def batch(frames):
        import pandas as pd

        carry: list[str] = []
        for pdf in frames:
            values = carry + pdf["t"].tolist()
            full = len(values) - len(values) % rows_per_insert
            out = [prefix + ",".join(values[i:i + rows_per_insert]) + ";"
                   for i in range(0, full, rows_per_insert)]
            carry = values[full:]
            if out:
                yield pd.DataFrame({"line": out})
        if carry:
            yield pd.DataFrame({"line": [prefix + ",".join(carry) + ";"]})

    return tuples.mapInPandas(batch, "line string")


def write_dump(df: DataFrame, folder: str, table: str, create: bool = True,
               rows_per_insert: int = 1000) -> str:
    """Write ``df`` as a dump of ``table`` into the new folder ``folder``."""
    spark = df.sparkSession
    check_name(table)
    spark.createDataFrame([(json.dumps(df.schema.jsonValue()),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(f"{folder}/schema")
    if create:
        header = ["-- dump of table `%s`" % table, "/*!40101 SET NAMES utf8mb4 */;"]
        spark.createDataFrame([(x,) for x in header + ddl_lines(df.schema, table)], "value string") \
            .coalesce(1).write.mode("errorifexists").text(f"{folder}/ddl")
    insert_lines(df, table, rows_per_insert).write.mode("errorifexists").text(f"{folder}/data")
    return folder


def dump_schema(spark: SparkSession, folder: str) -> StructType:
    text = spark.read.text(f"{folder}/schema").first()[0]
    return StructType.fromJson(json.loads(text))


def read_dump(spark: SparkSession, folder: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Load a dump written by ``write_dump`` back into typed rows."""
    schema = schema or dump_schema(spark, folder)
    return decode_rows(read_dump_lines(spark, f"{folder}/data"), schema, table)
