"""Table names: validation, quoting and parsing of comma-separated table lists."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.functions.text import strip_ws

# A table name we are willing to touch: non-empty ASCII letters, digits and underscores.
# The Spark pattern ends with \z so that a trailing line break is not accepted.
SAFE_NAME_PATTERN = r"^[A-Za-z0-9_]+\z"

_SAFE_NAME = re.compile(r"[A-Za-z0-9_]+")


class UnsafeTableName(ValueError):
    """Raised for a table name that could escape its namespace or folder."""


def is_safe_name(name: str) -> bool:
    return bool(name) and _SAFE_NAME.fullmatch(name) is not None


def check_name(name: str) -> str:
    """Return ``name`` unchanged if it is safe, else raise ``UnsafeTableName``."""
    if not isinstance(name, str) or not is_safe_name(name):
        raise UnsafeTableName(f"unsafe table name: {name!r}")
    return name


def quote_ident(*parts: str) -> str:
    """Back-quote a possibly qualified identifier for Spark SQL."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def safe_name_col(name: Column) -> Column:
    """Column expression: true when ``name`` is a safe table name."""
    return F.coalesce(name.rlike(SAFE_NAME_PATTERN), F.lit(False))


def split_table_lists(groups: DataFrame, group_col: str = "group_name",
                      list_col: str = "table_list") -> DataFrame:
    """One row per group and kept table name, in list order.

    The raw list is split on commas; each name is trimmed of surrounding white space;
    empty names are dropped; a repeated name keeps its first occurrence; case is kept.
    Returns ``group_name, position, table_name, valid`` with a 1-based ``position``
    among the kept names. Each group's list is one row, so the work per group is the
    length of its list, and groups are spread over tasks by Spark.
    """
    items = (
        groups.select(
            F.col(group_col).alias("group_name"),
            F.posexplode(F.split(F.col(list_col), ",")).alias("raw_pos", "raw_name"),
        )
        .select("group_name", "raw_pos", strip_ws(F.col("raw_name")).alias("table_name"))
        .where(F.length("table_name") > 0)
    )
    first = items.groupBy("group_name", "table_name").agg(F.min("raw_pos").alias("raw_pos"))
    order = Window.partitionBy("group_name").orderBy("raw_pos")
    return first.select(
        "group_name",
        F.row_number().over(order).cast("int").alias("position"),
        "table_name",
        safe_name_col(F.col("table_name")).alias("valid"),
    )
