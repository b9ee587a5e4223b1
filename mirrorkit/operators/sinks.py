"""Target endpoints: stage a complete table, then publish it under its name.

A target is a catalog namespace whose data lives in the shared folder. Every write of a
table goes to a new *version* table (``<name>__v<run>``); the published name is a view
over the current version. Readers therefore see either the old table or the new one,
never a partial write: if the write fails, the view still points at the old version.

Appends go into the version table behind the view, after the schemas were compared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorkit.functions.names import check_name, quote_ident
from mirrorkit.session import fresh_namespace, new_run_id, shared_root

# Table property of a published view that names the version table behind it.
CURRENT_VERSION_PROPERTY = "mirrorkit.current_version"
# Table property marking a table that is kept by key (see mirrorkit.operators.merge).
KEYED_PROPERTY = "mirrorkit.key_buckets"


class SchemaMismatch(ValueError):
    """Raised when rows to append do not have the target table's columns and types."""


def schema_columns(schema: StructType) -> list[tuple[str, str]]:
    """Column names and Spark SQL type names, in order."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column_name``, ``data_type``."""
    rows = [(i + 1, n, t) for i, (n, t) in enumerate(schema_columns(df.schema))]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string"
    )


OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for.

    ``insertInto`` takes the overwrite mode from the session, so it is set to dynamic
    for this write and restored afterwards.
    """
    conf = df.sparkSession.conf
    previous = conf.get(OVERWRITE_MODE_CONF, "static")
    conf.set(OVERWRITE_MODE_CONF, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(OVERWRITE_MODE_CONF, previous)


@dataclass
class WriteResult:
    table_name: str
    version: str
    rows_written: int


@dataclass
class Target:
    """A catalog namespace that receives copies of tables."""

    spark: SparkSession
    namespace: str
    # Version tables written through this object, oldest first, by published name.
    _made: dict[str, list[str]] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def create(cls, spark: SparkSession, purpose: str = "target") -> "Target":
        """A new, empty target namespace stored under the session's shared folder."""
        return cls(spark, fresh_namespace(spark, purpose))

    @classmethod
    def open(cls, spark: SparkSession, namespace: str, location: str | None = None) -> "Target":
        """A named target namespace, created on first use.

        New namespaces are stored under ``location`` or, by default, under the session's
        shared folder.
        """
        check_name(namespace)
        if not spark.catalog.databaseExists(namespace):
            where = location or f"{shared_root(spark)}/mirrorkit/{namespace}.db"
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(namespace)} LOCATION '{where}'")
        return cls(spark, namespace)

    def qualified(self, name: str) -> str:
        return quote_ident(self.namespace, check_name(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{check_name(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def sql(self, text: str) -> DataFrame:
        """Run one SQL statement with the target's namespace as the current one.

        Table names are resolved when the statement is analysed, so the returned
        DataFrame keeps reading the target after the previous namespace is restored.
        """
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(text)
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    def current_version(self, name: str) -> str | None:
        """The version table behind a published name, or None if it is not published."""
        return self.table_property(name, CURRENT_VERSION_PROPERTY)

    def new_version_name(self, name: str) -> str:
        return f"{check_name(name)}__v{new_run_id()}"

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              version: str | None = None) -> tuple[str, int]:
        """Write ``df`` whole into a new version table; return its name and row count."""
        if version is None:
            version = self.new_version_name(name)
            self._made.setdefault(name, []).append(version)
        obs = Observation(f"stage_{version}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(quote_ident(self.namespace, version))
        return version, int(obs.get["rows"])

    def publish(self, name: str, version: str, columns: list[str] | None = None,
                properties: dict[str, str] | None = None, where: str | None = None) -> None:
        """Point the published name at ``version``; only the listed columns are shown.

        ``where`` is a SQL condition on the version table's columns that hides rows.
        """
        cols = "*" if columns is None else ", ".join(quote_ident(c) for c in columns)
        props = {CURRENT_VERSION_PROPERTY: version, **(properties or {})}
        text = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        cond = f" WHERE {where}" if where else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({text}) "
            f"AS SELECT {cols} FROM {quote_ident(self.namespace, version)}{cond}"
        )

    def publish_query(self, name: str, version: str, query: str,
                      properties: dict[str, str] | None = None) -> None:
        """Publish ``name`` as a view over ``query``, recording ``version`` behind it."""
        props = {CURRENT_VERSION_PROPERTY: version, **(properties or {})}
        text = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({text}) "
                       f"AS {query}")

    def table_property(self, name: str, key: str) -> str | None:
        """A property of a published view, or None."""
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('{key}')").collect()
        value = rows[0]["value"] if rows else None
        if value is None or value.startswith("Table ") or "does not have property" in value:
            return None
        return value

    def replace(self, df: DataFrame, name: str) -> WriteResult:
        """Replace the rows and schema of ``name``: stage the new table, then publish it."""
        version, rows = self.stage(df, name)
        self.publish(name, version)
        return WriteResult(name, version, rows)

    def clone_schema(self, df: DataFrame, name: str) -> WriteResult:
        """Recreate ``name`` with the columns of ``df`` and no rows."""
        return self.replace(df.limit(0), name)

    def append(self, df: DataFrame, name: str) -> WriteResult:
        """Add rows to a published table, refusing rows of another schema.

        The schemas are compared before anything is written; the existing rows and the
        table definition are left alone.
        """
        version = self.current_version(name)
        if version is None:
            raise SchemaMismatch(f"target table {name!r} does not exist; replace it first")
        have = schema_columns(self.read(name).schema)
        got = schema_columns(df.schema)
        if have != got:
            raise SchemaMismatch(f"append to {name!r}: target has {have}, rows have {got}")
        if self.table_property(name, KEYED_PROPERTY) is not None:
            raise SchemaMismatch(f"{name!r} is kept by key; merge rows into it instead")
        stored = self.spark.table(quote_ident(self.namespace, version))
        # Columns the view hides (such as the chunk number of a chunked copy) are
        # partition columns of the version table; appended rows leave them empty.
        out = df.select(*[F.col(f.name) if f.name in df.columns
                          else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in stored.schema.fields])
        obs = Observation(f"append_{version}_{new_run_id()}")
        observed = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.insertInto(quote_ident(self.namespace, version))
        self.spark.catalog.refreshTable(quote_ident(self.namespace, version))
        return WriteResult(name, version, int(obs.get["rows"]))

    def keep_latest(self, name: str, versions: int = 2) -> list[str]:
        """Drop old copies of ``name`` but for the latest ``versions``; return those dropped.

        Only copies that this object wrote are dropped, and never the published one. Call it
        after a refresh, once no reader needs the older copies any more.
        """
        if versions < 1:
            raise ValueError("versions must be positive")
        made, current = self._made.get(name, []), self.current_version(name)
        old = [v for v in made[:-versions] if v != current]
        for version in old:
            self.spark.sql(f"DROP TABLE IF EXISTS {quote_ident(self.namespace, version)}")
        self._made[name] = [v for v in made if v not in old]
        return old
