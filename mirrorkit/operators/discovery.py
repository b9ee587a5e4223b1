"""Find out how copied tables are keyed and linked, since copies arrive without constraints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from mirrorkit.operators.compare import row_digest

# Rows looked at first to rule column sets out; what passes is tested on all rows.
SAMPLE_ROWS = 10_000
# Column sets tested in one pass.
SETS_PER_PASS = 64
# One digest in so many is looked at before all of them are.
FIRST_PART = 16
# Column sets that make it worth finding first which rows share a value of one of their columns.
LEAST_SETS = 3
# Repeated values of a column at most that are sent to all tasks, about 10 MB.
MOST_REPEATED = 250_000
# Share of a column's distinct values that must occur in the column it refers to, in percent.
MIN_FOUND = 95


def _repeated_sets(df: DataFrame, sets: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those column sets in which two rows agree.

    Rows that agree share their digest, so a fixed part of all digests holds every copy of the rows
    in it. That part is searched first and rules out most sets; only the rest is searched in full.
    """
    digests = df.select(*[row_digest(df, [c]).alias(c) for c in df.columns])
    cells = digests.select(*[F.xxhash64(c).alias(f"a{i}") for i, c in enumerate(digests.columns)],
                           *[F.xxhash64(F.lit(1), c).alias(f"b{i}") for i, c in enumerate(digests.columns)])
    place = {c: i for i, c in enumerate(df.columns)}
    out: set[tuple[str, ...]] = set()
    for part in (FIRST_PART, 1):
        left = [s for s in sets if s not in out]
        for at in range(0, len(left), SETS_PER_PASS):
            some = left[at:at + SETS_PER_PASS]
            values = F.array(*[F.struct(F.lit(i).alias("set"), F.xxhash64(*[f"a{place[c]}" for c in columns]).alias("a"),
                                        F.xxhash64(*[f"b{place[c]}" for c in columns]).alias("b"))
                               for i, columns in enumerate(some)])
            searched = cells.select(F.explode(values).alias("v")).select("v.*").where(F.pmod("a", F.lit(part)) == 0)
            twice = searched.groupBy("set", "a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            out |= {some[r[0]] for r in twice.select("set").distinct().collect()}
    return out


def _rows_sharing(df: DataFrame, column: str) -> DataFrame:
    """The rows whose value of ``column`` occurs in another row too; all rows if many values do."""
    value = F.xxhash64(row_digest(df, [column]))
    counts = df.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where("n > 1").select("_value").limit(MOST_REPEATED + 1).checkpoint()
    if repeated.count() > MOST_REPEATED:
        return df
    return df.join(F.broadcast(repeated), value == repeated["_value"], "left_semi")


def _repeated_by_column(df: DataFrame, sets: list[tuple[str, ...]], distinct: dict[str, int]) -> set[tuple[str, ...]]:
    """Those column sets in which two rows agree, given about how many values each column has.

    Rows that agree in a set agree in each of its columns. So sets are grouped by their column with
    the most values, and a group is searched only in the rows that share a value of that column.
    """
    groups: dict[str, list[tuple[str, ...]]] = {}
    for columns in sets:
        groups.setdefault(max(columns, key=distinct.__getitem__), []).append(columns)
    few = [s for group in groups.values() if len(group) < LEAST_SETS for s in group]
    out = _repeated_sets(df, few) if few else set()
    for column, group in groups.items():
        if len(group) >= LEAST_SETS:
            out |= _repeated_sets(_rows_sharing(df, column), group)
    return out


def find_unique_keys(df: DataFrame, most_columns: int = 3) -> list[tuple[str, ...]]:
    """The smallest column sets of up to ``most_columns`` columns in which no two rows agree.

    Sets are tried by size, and those that contain a key already found are skipped. A bounded
    sample rules out most sets: two rows that agree in it are proof enough. The rest is tested on
    all rows that can have a copy, by digests of 128 bits in which nulls equal nulls.
    """
    if _repeated_sets(df, [tuple(df.columns)]):
        return []
    sample = df.limit(SAMPLE_ROWS).select(*[row_digest(df, [c]).alias(c) for c in df.columns]).toPandas()
    codes = {c: sample[c].factorize()[0] for c in df.columns}
    distinct = {c: sample[c].nunique() for c in df.columns}
    keys: list[tuple[str, ...]] = []
    for size in range(1, most_columns + 1):
        sets = [s for s in combinations(df.columns, size) if not any(set(key) <= set(s) for key in keys)]
        alive = [s for s in sets if len(set(zip(*(codes[c] for c in s), strict=True))) == len(sample)]
        repeated = _repeated_by_column(df, alive, distinct)
        keys += [s for s in alive if s not in repeated]
    return keys


def unique_keys_report(tables: dict[str, DataFrame], most_columns: int = 3) -> DataFrame:
    """``table_name, key_columns, column_count, has_nulls``: the smallest keys of every table."""
    rows = []
    for name, df in tables.items():
        nulls = df.select(*[F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)).alias(c) for c in df.columns]).first()
        rows += [(name, ",".join(key), len(key), any(nulls[c] for c in key)) for key in find_unique_keys(df, most_columns)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int, has_nulls boolean")


def find_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Which integer and text columns refer to which, one row per pair of columns.

    A column refers to another one without repeated values if at least ``MIN_FOUND`` percent of its
    distinct values occur there. Each table is read once. Every distinct value is
    reduced to the set of columns that hold it, and pairs are formed from the few different
    sets, not from values.
    """
    parts = []
    for name, df in tables.items():
        cells = []
        for field in df.schema.fields:
            if isinstance(field.dataType, (IntegralType, StringType)):
                text = isinstance(field.dataType, StringType)
                value = F.sha2(field.name, 256) if text else F.col(field.name).cast("string")
                cells.append(F.struct(F.lit(f"{name}.{field.name}").alias("col"), F.lit(text).alias("text"), value.alias("value")))
        if cells:
            parts.append(df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where("value IS NOT NULL"))
    values = reduce(DataFrame.unionByName, parts).groupBy("text", "value", "col").agg(F.count(F.lit(1)).alias("n"))
    holders = values.groupBy("text", "value").agg(F.sort_array(F.collect_list("col")).alias("cols"),
                                                  F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("col")))).alias("twice"))
    sets = holders.groupBy("cols", "twice").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    one = sets.select(F.explode("cols").alias("col"), "twice", "n").groupBy("col").agg(
        F.sum("n").alias("size"), F.max(F.array_contains("twice", F.col("col"))).alias("repeats"))
    pairs = sets.select(F.explode("cols").alias("a"), "cols", "n").select("a", F.explode("cols").alias("b"), "n").where("a != b")
    shared = pairs.groupBy("a", "b").agg(F.sum("n").alias("found"))
    held = shared.join(one.select(F.col("col").alias("a"), F.col("size").alias("distinct_values")), "a").join(
        one.where("NOT repeats").select(F.col("col").alias("b"), F.col("size").alias("to_values")), "b")
    refers = held.where(F.col("found") * 100 >= F.col("distinct_values") * MIN_FOUND)
    least = refers.groupBy("a").agg(F.min("to_values").alias("least"))

    def part(column: str, at: int) -> F.Column:
        return F.split(column, r"\.")[at]

    return refers.join(least, "a").select(
        part("a", 0).alias("from_table"), part("a", 1).alias("from_column"), part("b", 0).alias("to_table"),
        part("b", 1).alias("to_column"), "distinct_values", (F.col("distinct_values") - F.col("found")).alias("orphan_values"),
        "to_values", (F.col("to_values") == F.col("least")).alias("tightest"))
