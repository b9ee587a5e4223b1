"""Lay a table out so that filters on either of two columns skip many of its files.

Each column is cut into bands that hold about equally many rows. The bits of a row's two bands
are interleaved into its place on a space-filling curve, and the rows are dealt into files of
equal size along the curve. A file thus covers a small range of both columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.operators.chunks import RANK, rank_rows
from mirrorkit.operators.sinks import Target, WriteResult

# Each column is cut into 2 ** BAND_BITS bands.
BAND_BITS = 6
MIN_FILES = 16
ROWS_PER_FILE = 500_000
FILE_COLUMN = "file_part"


def _number(df: DataFrame, column: str) -> Column:
    """A column's value as a number that sorts like it."""
    kind = df.schema[column].dataType.typeName()
    if kind == "timestamp_ntz":
        return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column)).cast("double")
    if kind in ("timestamp", "date"):
        return F.unix_timestamp(F.col(column).cast("timestamp")).cast("double")
    return F.col(column).cast("double")


def curve_place(df: DataFrame, columns: tuple[str, str]) -> Column:
    """Each row's place on a Z-order curve through the bands of two columns; nulls lie in the first band."""
    cuts = [i / 2 ** BAND_BITS for i in range(1, 2 ** BAND_BITS)]
    bounds = df.select(*[F.percentile_approx(_number(df, c), cuts, 10_000).alias(c) for c in columns]).first()
    place = F.lit(0)
    for at, column in enumerate(columns):
        edges = [F.lit(float(b)) for b in bounds[column] or []]
        number = _number(df, column)
        # The band is the number of edges below the value: the value's place among them when sorted.
        band = F.coalesce(F.array_position(F.sort_array(F.array(*edges, number)), number) - 1, F.lit(0)).cast("int")
        # Looking the spread bits up keeps the band in one expression, which Spark works out once a row.
        spread = [sum((i >> bit & 1) << 2 * bit + at for bit in range(BAND_BITS)) for i in range(2 ** BAND_BITS)]
        place = place + F.get(F.array(*[F.lit(s) for s in spread]), band)
    return place


def clustered_copy(target: Target, df: DataFrame, name: str, columns: tuple[str, str],
                   rows_per_file: int = ROWS_PER_FILE) -> WriteResult:
    """Replace ``name`` with ``df``, in at least 16 files of equal row counts clustered by both ``columns``.

    A value that holds a large share of the rows fills as many files as it needs.
    """
    rows = df.count()
    files = min(max(MIN_FILES, math.ceil(rows / rows_per_file)), max(rows, 1))
    placed = rank_rows(df.withColumn("_place", curve_place(df, columns)), ["_place", *columns])
    part = F.floor((F.col(RANK) - 1) * files / rows).cast("int") if rows else F.lit(0)
    out = placed.withColumn(FILE_COLUMN, part).drop("_place", RANK).repartition(files, FILE_COLUMN)
    version, written = target.stage(out, name, partition_by=[FILE_COLUMN])
    target.publish(name, version, columns=df.columns)
    return WriteResult(name, version, written)


def files_per_filter(copy: DataFrame, filters: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``filter_column, filter_value, matching_rows, files_read, files``, one row per value of each filter.

    ``filters`` gives for a column what rows are filtered by and how that is written. A file is
    read if the value lies between the least and the greatest in it, as its statistics tell.
    """
    files = copy.select("*", F.input_file_name().alias("_file"))
    total = files.agg(F.count_distinct("_file").alias("files"))
    out = None
    for column, (value, text) in filters.items():
        ranges = files.groupBy("_file").agg(F.min(value).alias("low"), F.max(value).alias("high"))
        values = copy.where(value.isNotNull()).groupBy(value.alias("value"), text.alias("filter_value")).agg(
            F.count(F.lit(1)).alias("matching_rows"))
        # Few values and few files meet here, however many rows there are.
        met = values.join(F.broadcast(ranges), (F.col("value") >= F.col("low")) & (F.col("value") <= F.col("high")))
        read = met.groupBy("filter_value", "matching_rows").agg(F.count(F.lit(1)).alias("files_read"))
        rows = read.crossJoin(F.broadcast(total)).select(
            F.lit(column).alias("filter_column"), "filter_value", "matching_rows", "files_read", "files")
        out = rows if out is None else out.unionByName(rows)
    return out
