"""Small copies of linked tables in which every reference still finds its row.

A subset starts from chosen rows of one table, takes the rows that belong to them, and then adds
what any copied row refers to, again and again, until nothing is missing. Only keys travel
between the steps: each step joins the keys added last with the tables that refer onwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """Column ``column`` of table ``child`` names a row of table ``parent`` by its key."""

    child: str
    column: str
    parent: str


def _key(table: DataFrame) -> str:
    """Tables are keyed by their first column."""
    return table.columns[0]


def _named(table: DataFrame, column: str) -> DataFrame:
    """The distinct values of a reference, as keys."""
    return table.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("key")).distinct()


def _rows(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``column`` is among ``keys``."""
    return table.join(keys, table[column] == keys["key"], "left_semi")


def subset_keys(tables: dict[str, DataFrame], references: Sequence[Reference], start: str, chosen: Column,
                owned: Sequence[Reference] = ()) -> dict[str, DataFrame]:
    """The keys of each table's rows that the subset holds, as column ``key``.

    ``chosen`` is a condition on the rows of table ``start``. ``owned`` references are followed
    downwards, in the order given: rows that refer to rows taken so far come along. Rows added
    later, because something refers to them, bring only what they refer to themselves. References may
    form cycles. Null references and those without a row are left alone.
    """
    fresh = {name: None for name in tables}
    fresh[start] = tables[start].where(chosen).select(F.col(_key(tables[start])).cast("long").alias("key")).distinct().checkpoint()
    for ref in owned:
        mine = _rows(tables[ref.child], ref.column, fresh[ref.parent])
        more = mine.select(F.col(_key(tables[ref.child])).cast("long").alias("key"))
        fresh[ref.child] = (more if fresh[ref.child] is None else more.union(fresh[ref.child])).distinct().checkpoint()
    taken = dict(fresh)
    while any(keys is not None for keys in fresh.values()):
        wanted: dict[str, DataFrame] = {}
        for ref in references:
            if fresh[ref.child] is not None:
                table = tables[ref.child]
                named = _named(_rows(table, _key(table), fresh[ref.child]), ref.column)
                wanted[ref.parent] = wanted[ref.parent].union(named) if ref.parent in wanted else named
        fresh = {name: None for name in tables}
        for name, keys in wanted.items():
            there = keys.distinct().join(tables[name].select(F.col(_key(tables[name])).alias("known")),
                                         F.col("key") == F.col("known"), "left_semi")
            new = (there if taken[name] is None else there.join(taken[name], "key", "left_anti")).checkpoint()
            if not new.isEmpty():
                fresh[name] = new
                taken[name] = new if taken[name] is None else taken[name].union(new)
    none = tables[start].sparkSession.createDataFrame([], "key long")
    return {name: none if keys is None else keys for name, keys in taken.items()}


def subset_with_references(tables: dict[str, DataFrame], references: Sequence[Reference], start: str, chosen: Column,
                           owned: Sequence[Reference] = ()) -> dict[str, DataFrame]:
    """The whole rows of each table that ``subset_keys`` finds, each once."""
    keys = subset_keys(tables, references, start, chosen, owned)
    return {name: _rows(table, _key(table), keys[name]) for name, table in tables.items()}
