"""Dump jobs: load the address dumps, check them, and export tables as dump text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorkit.operators.dump_export import read_dump, write_dump
from mirrorkit.operators.merge import KeyedTable
from mirrorkit.operators.sinks import Target
from mirrorkit.operators.watermarks import WatermarkStore
from mirrorkit.session import fresh_folder
from mirrorkit.sources import dumps
from mirrorkit.sources.tables import ParquetSource

DUMPED_TABLE = "address"
DUMPED_KEY = "id_address"


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return ParquetSource(spark, source_dir).read("dump_line")


def _schema(lines: DataFrame):
    return dumps.schema_from_definition(dumps.table_definition(lines, DUMPED_TABLE))


def dump_schema_from_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of the dumped address table, from its CREATE TABLE text."""
    return dumps.table_definition(_lines(spark, source_dir), DUMPED_TABLE)


def dump_load_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete INSERT of every address dump as typed rows, loaded into a target."""
    lines = _lines(spark, source_dir)
    rows = dumps.decode_rows(lines, _schema(lines), DUMPED_TABLE)
    target = Target.create(spark, "dump_load")
    target.replace(rows, DUMPED_TABLE)
    return target.read(DUMPED_TABLE)


def dump_load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the good statements and put every statement that cannot load aside, with why."""
    lines = _lines(spark, source_dir)
    schema = _schema(lines)
    target = Target.create(spark, "dump_quarantine")
    good = dumps.accepted_lines(lines, schema, DUMPED_TABLE)
    target.replace(dumps.decode_rows(good, schema, DUMPED_TABLE), DUMPED_TABLE)
    target.replace(dumps.quarantine(lines, schema, DUMPED_TABLE), f"{DUMPED_TABLE}_quarantine")
    return target.read(f"{DUMPED_TABLE}_quarantine")


def dump_load_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per address id, from the most recent export of its chunk."""
    lines = _lines(spark, source_dir)
    return dumps.latest_rows(lines, _schema(lines), DUMPED_KEY, DUMPED_TABLE)


def dump_load_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring an address copy up to date from the dump files exported since it was loaded."""
    lines = _lines(spark, source_dir)
    schema = _schema(lines)
    target = Target.create(spark, "dump_incremental")
    copy, store = KeyedTable(target, DUMPED_TABLE, DUMPED_KEY), WatermarkStore(target)
    copy.create(dumps.latest_rows(lines, schema, DUMPED_KEY, DUMPED_TABLE))
    store.save(DUMPED_TABLE, last_export(lines))
    folder = lines.unionByName(ParquetSource(spark, source_dir).read("dump_update_line"))
    load_new_exports(folder, schema, copy, store)
    return copy.read()


def last_export(lines: DataFrame) -> str | None:
    """The latest export time among dump files, as text; None without files."""
    return lines.agg(F.max(dumps.export_stamp(F.col("dump_file"))).cast("string")).first()[0]


def load_new_exports(lines: DataFrame, schema: StructType, copy: KeyedTable, store: WatermarkStore) -> bool:
    """Merge the rows of files exported after the last loaded export time; false if there are none.

    The new export time is stored after the merge, so a run that stops in between loads the same
    files again, which changes nothing.
    """
    mark = store.load(copy.name)
    new = lines if mark is None else lines.where(
        dumps.export_stamp(F.col("dump_file")) > F.lit(mark).cast("timestamp_ntz"))
    latest = last_export(new)
    if latest is None:
        return False
    copy.merge(upserts=dumps.latest_rows(new, schema, copy.key, copy.name))
    store.save(copy.name, latest)
    return True


def dump_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dump file: table, chunk, export time, statements, rows and completeness."""
    return dumps.file_checks(_lines(spark, source_dir))


def dump_export_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export storefront as data-only dump text, one row per INSERT; read the lines back."""
    folder = fresh_folder(spark, "storefront_dump")
    write_dump(ParquetSource(spark, source_dir).read("storefront"), folder, "storefront",
               create=False, rows_per_insert=1)
    return spark.read.text(f"{folder}/data").withColumnRenamed("value", "line")


def dump_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export shopper with its definition as multi-row INSERTs and load it back."""
    folder = fresh_folder(spark, "shopper_dump")
    write_dump(ParquetSource(spark, source_dir).read("shopper"), folder, "shopper",
               create=True, rows_per_insert=100)
    return read_dump(spark, folder, "shopper")


# The INSERT lines of the storefront export, built by string concatenation.
DUMP_EXPORT_TABLE_SQL = """
WITH q AS (
  SELECT *, replace(replace(replace(replace(replace(replace(replace(
    name, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r'),
    chr(0), '\\0'), chr(26), '\\Z') AS n,
  replace(replace(replace(replace(replace(replace(replace(
    domain, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r'),
    chr(0), '\\0'), chr(26), '\\Z') AS d,
  replace(replace(replace(replace(replace(replace(replace(
    theme_name, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r'),
    chr(0), '\\0'), chr(26), '\\Z') AS t
  FROM storefront)
SELECT 'INSERT INTO `storefront` VALUES (' || shop_id || ',' || shop_group_id || ','
       || coalesce('''' || n || '''', 'NULL') || ',' || coalesce('''' || d || '''', 'NULL') || ','
       || coalesce('''' || t || '''', 'NULL') || ',' || active || ',' || deleted || ');' AS line
FROM q
"""

DUMP_ROUND_TRIP_SQL = "SELECT * FROM shopper"
