"""Keyed target tables that are changed in place by key.

A keyed table is stored in a fixed number of hash buckets of its key (one partition
folder per bucket). A merge rewrites only the buckets its changes touch: the touched
buckets' rows are read, changed keys are replaced or removed, and the result is staged
and then swapped in bucket by bucket with dynamic partition overwrite. Buckets left
without rows are dropped. That writes each touched bucket twice, so changes that touch half of
the buckets or more are merged into a new version of the table instead, which is written once and
then published. Re-running a merge with the same changes changes nothing.

For frequent small merges a keyed table can keep a delta instead (merge on read): a merge
appends its changes, with a sequence number, to a delta table clustered the same way;
readers see the base rows of unchanged keys plus the latest delta row of changed ones;
``compact`` folds the delta into the base bucket by bucket and empties it. The delta is
compacted on its own once it holds more than a set share of the base's rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.names import quote_ident
from mirrorkit.operators.sinks import KEYED_PROPERTY, Target, overwrite_partitions
from mirrorkit.session import new_run_id

KEY_BUCKET = "_key_bucket"
BUCKETS_PROPERTY = KEYED_PROPERTY
# Rows per key bucket when a keyed table is created; a merge rewrites whole buckets.
ROWS_PER_BUCKET = 2_000_000
# Tasks that share the rows of one bucket when it is written, so that none has to sort a whole one.
TASKS_PER_BUCKET = 8
DELTA_PROPERTY = "mirrorkit.delta_table"
WHERE_PROPERTY = "mirrorkit.row_filter"
ROWS_PROPERTY = "mirrorkit.base_rows"
SEQ, DELETE = "_seq", "_delete"
# A delta holding more rows than this share of the base is compacted after a merge.
COMPACT_SHARE = 0.1


def key_bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows of key buckets dealt to tasks; Spark joins parts that are small."""
    return rows.repartition(F.col(KEY_BUCKET), F.pmod(F.xxhash64(F.lit("task"), key), F.lit(TASKS_PER_BUCKET)))


@dataclass
class KeyedTable:
    """A published target table whose rows are clustered by a hash of ``key``."""

    target: Target
    name: str
    key: str
    buckets: int | None = None
    deltas: bool = False

    @property
    def version(self) -> str:
        v = self.target.current_version(self.name)
        if v is None:
            raise LookupError(f"keyed table {self.name!r} is not published")
        return v

    @classmethod
    def open(cls, target: Target, name: str, key: str) -> "KeyedTable":
        """A keyed table published earlier, with the bucket count it was created with."""
        buckets = target.table_property(name, BUCKETS_PROPERTY)
        if buckets is None:
            raise LookupError(f"{name!r} is not a keyed table")
        return cls(target, name, key, int(buckets),
                   deltas=target.table_property(name, DELTA_PROPERTY) is not None)

    def create(self, rows: DataFrame, visible: list[str] | None = None,
               where: str | None = None) -> None:
        """Replace the table with ``rows``, clustered into key buckets.

        Unless given, the bucket count follows the row count, so that one bucket holds
        about ``ROWS_PER_BUCKET`` rows and a merge rewrites little more than it changes.
        ``visible`` and ``where`` choose the columns and rows readers see; the others
        (row versions, deletion markers) stay in the table for later merges.
        """
        if self.buckets is None:
            n = rows.count()
            self.buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
        staged = rows.withColumn(KEY_BUCKET, key_bucket(self.key, self.buckets))
        version, self._rows = self.target.stage(_dealt(staged, self.key), self.name, partition_by=[KEY_BUCKET])
        self._visible, self._where = visible or rows.columns, where
        if self.deltas:
            self._new_delta(version, rows)
        self._publish(version)

    def _q(self, table: str) -> str:
        return quote_ident(self.target.namespace, table)

    def _new_delta(self, version: str, rows: DataFrame) -> None:
        empty = rows.limit(0).withColumns({SEQ: F.lit(0).cast("long"), DELETE: F.lit(False),
                                           KEY_BUCKET: F.lit(0)})
        self._delta = f"{version}__delta_{new_run_id()}"
        self.target.stage(empty, self._delta, partition_by=[KEY_BUCKET], version=self._delta)

    def _publish(self, version: str) -> None:
        props = {BUCKETS_PROPERTY: str(self.buckets)}
        if self._where:
            props[WHERE_PROPERTY] = self._where
        if not self.deltas:
            self.target.publish(self.name, version, columns=self._visible,
                                properties=props, where=self._where)
            return
        props |= {DELTA_PROPERTY: self._delta, ROWS_PROPERTY: str(self._rows)}
        self.target.publish_query(self.name, version, self._resolved_sql(version, self._visible,
                                                                       self._where), props)

    def _resolved_sql(self, version: str, columns: list[str], where: str | None, buckets: str = "TRUE") -> str:
        """Base rows of keys without delta rows, plus the latest delta row of the others.

        ``buckets`` is a condition on the bucket column, which chooses the folders read.
        """
        cols = ", ".join(quote_ident(c) for c in columns)
        key = quote_ident(self.key)
        stored = [c for c in self.target.spark.table(self._q(version)).columns if c != KEY_BUCKET]
        all_cols = ", ".join(quote_ident(c) for c in stored)
        cond = f" WHERE {where}" if where else ""
        return (
            f"SELECT {cols} FROM ("
            f"SELECT {all_cols} FROM (SELECT * FROM {self._q(version)} WHERE {buckets}) b LEFT ANTI JOIN "
            f"(SELECT DISTINCT {key}, {KEY_BUCKET} FROM {self._q(self._delta)} WHERE {buckets}) d "
            f"ON b.{key} = d.{key} AND b.{KEY_BUCKET} = d.{KEY_BUCKET} "
            f"UNION ALL SELECT {all_cols} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {SEQ} DESC) AS _rn FROM {self._q(self._delta)} WHERE {buckets}) x "
            f"WHERE _rn = 1 AND NOT {DELETE}) r{cond}")

    def stored(self) -> DataFrame:
        """All stored rows and columns, hidden ones included, without the bucket column."""
        full = self.target.spark.table(self._q(self.version))
        if not self._delta_name():
            return full.drop(KEY_BUCKET)
        stored = [c for c in full.columns if c != KEY_BUCKET]
        return self.target.sql(self._resolved_sql(self.version, stored, None))

    def stored_near(self, keys: DataFrame) -> DataFrame:
        """``stored()`` rows of the buckets that ``keys`` fall into; other buckets are not read.

        ``keys`` holds keys in a column named like the table's key.
        """
        if self.buckets is None:
            self.buckets = int(self.target.table_property(self.name, BUCKETS_PROPERTY))
        touched = [r[0] for r in keys.select(key_bucket(self.key, self.buckets)).distinct().collect()]
        within = f"{KEY_BUCKET} IN ({', '.join(map(str, sorted(touched)))})" if touched else "FALSE"
        full = self.target.spark.table(self._q(self.version))
        if not self._delta_name():
            return full.where(within).drop(KEY_BUCKET)
        return self.target.sql(self._resolved_sql(self.version, [c for c in full.columns if c != KEY_BUCKET], None, within))

    def _delta_name(self) -> str | None:
        # Read each time: another process may have compacted the table since.
        self._delta = self.target.table_property(self.name, DELTA_PROPERTY)
        return self._delta

    def read(self) -> DataFrame:
        return self.target.read(self.name)

    def merge(self, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> int:
        """Upsert rows and delete keys; return the number of buckets rewritten.

        ``upserts`` holds at most one row per key, with the table's columns; ``deletes``
        holds keys in a column named like the table's key. A key in both is upserted.
        """
        spark = self.target.spark
        if self.buckets is None:
            self.buckets = int(self.target.table_property(self.name, BUCKETS_PROPERTY))
        full = quote_ident(self.target.namespace, self.version)
        stored = spark.table(full)
        columns = [c for c in stored.columns if c != KEY_BUCKET]
        parts = []
        if upserts is not None:
            parts.append(upserts.select(*columns).withColumn(DELETE, F.lit(False)))
        if deletes is not None:
            keys = deletes.select(self.key).join(upserts.select(self.key), self.key, "left_anti") \
                if upserts is not None else deletes.select(self.key)
            nulls = [F.col(self.key) if c == self.key
                     else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in columns]
            parts.append(keys.distinct().select(*nulls, F.lit(True).alias(DELETE)))
        if not parts:
            return 0
        changes = parts[0]
        for p in parts[1:]:
            changes = changes.unionByName(p)
        if self._delta_name():
            return self._append_delta(changes)
        before = self.version
        touched, version = self._rewrite(changes)
        if version != before:
            self._replace(version)
        return touched

    def _replace(self, version: str) -> None:
        """Show ``version`` as readers saw the one before it, which is dropped if this object wrote it."""
        self._visible = self.target.read(self.name).columns
        self._where = self.target.table_property(self.name, WHERE_PROPERTY) or None
        self._publish(version)
        self.target.keep_latest(self.name, 1)

    def _append_delta(self, changes: DataFrame) -> int:
        """Append one merge's changes to the delta; compact when it has grown large."""
        spark = self.target.spark
        last = spark.table(self._q(self._delta)).agg(F.max(SEQ)).first()[0]
        seq = (last or 0) + 1
        out = changes.withColumns({SEQ: F.lit(seq).cast("long"),
                                   KEY_BUCKET: key_bucket(self.key, self.buckets)})
        columns = spark.table(self._q(self._delta)).columns
        out.select(*columns).write.insertInto(self._q(self._delta))
        # The rows may come from another session (a stream's micro-batch); refresh the
        # table here so this session's readers see the new files.
        spark.catalog.refreshTable(self._q(self._delta))
        delta_rows = spark.table(self._q(self._delta)).count()
        if delta_rows > COMPACT_SHARE * max(1, int(self.target.table_property(self.name, ROWS_PROPERTY))):
            return self.compact()
        return 0

    def compact(self) -> int:
        """Fold the delta into the base, rewriting the buckets it touches; empty the delta."""
        if not self._delta_name():
            return 0
        spark = self.target.spark
        delta = spark.table(self._q(self._delta))
        latest = delta.groupBy(self.key).agg(F.max(F.struct(SEQ, *[
            c for c in delta.columns if c not in (self.key, SEQ, KEY_BUCKET)])).alias("_l"))
        base_cols = [c for c in spark.table(self._q(self.version)).columns if c != KEY_BUCKET]
        changes = latest.select(F.col(self.key), *[F.col(f"_l.{c}").alias(c)
                                                   for c in base_cols + [DELETE] if c != self.key])
        touched, version = self._rewrite(changes)
        old = self._delta
        base = spark.table(self._q(version)).drop(KEY_BUCKET)
        self._rows = base.count()
        self._new_delta(version, base)
        self._replace(version)
        spark.sql(f"DROP TABLE IF EXISTS {self._q(old)}")
        return touched

    def _rewrite(self, changes: DataFrame) -> tuple[int, str]:
        """Copy-on-write merge of ``changes`` (table columns plus the delete flag).

        Returns the number of buckets touched and the version that holds the merged rows: the
        published one, or a new one that is yet to be published.
        """
        spark = self.target.spark
        version = self.version
        full = quote_ident(self.target.namespace, version)
        stored = spark.table(full)
        columns = [c for c in stored.columns if c != KEY_BUCKET]
        # The changes are computed once and kept in a staging table: their inputs (a diff
        # of two tables, a feed reduced per key) are too costly to evaluate once per use.
        pending = f"{version}__changes_{new_run_id()}"
        self.target.stage(changes.withColumn(KEY_BUCKET, key_bucket(self.key, self.buckets)),
                          pending, version=pending)
        changed = spark.table(quote_ident(self.target.namespace, pending))
        touched = sorted(r[0] for r in changed.select(KEY_BUCKET).distinct().collect())
        made = [pending]
        if touched:
            anew = 2 * len(touched) >= self.buckets
            current = stored if anew else stored.where(F.col(KEY_BUCKET).isin(touched))
            kept = current.join(changed.select(self.key), self.key, "left_anti")
            new_rows = kept.unionByName(changed.where(~F.col(DELETE)).select(*columns, KEY_BUCKET))
            new_rows = _dealt(new_rows.select(*columns, KEY_BUCKET), self.key)
            if anew:
                version, _ = self.target.stage(new_rows, self.name, partition_by=[KEY_BUCKET])
            else:
                made.append(f"{version}__merge_{new_run_id()}")
                self.target.stage(new_rows, made[-1], partition_by=[KEY_BUCKET], version=made[-1])
                self._swap_in(spark.table(quote_ident(self.target.namespace, made[-1])), full, touched)
        for name in made:
            spark.sql(f"DROP TABLE IF EXISTS {quote_ident(self.target.namespace, name)}")
        return len(touched), version

    def _swap_in(self, staged: DataFrame, full: str, touched: list[int]) -> None:
        """Put the staged rows of the ``touched`` buckets in place of those of table ``full``."""
        spark = self.target.spark
        overwrite_partitions(staged, full)
        spark.catalog.refreshTable(full)
        filled = {r[0] for r in staged.select(KEY_BUCKET).distinct().collect()}
        for b in touched:
            if b not in filled:
                spark.sql(f"ALTER TABLE {full} DROP IF EXISTS PARTITION ({KEY_BUCKET} = {b})")
