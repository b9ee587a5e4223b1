"""SQL dump text as a source: table definitions, typed rows, checks and quarantine.

Input is a DataFrame of dump lines ``dump_file, line_no, line`` (``line_no`` may be null
when only the text is known). mysqldump writes each ``INSERT`` on one line with its
newlines escaped, so every statement decodes on its own: the work is a per-line regex
projection with no shuffle, and it scales with the number of lines, not of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorkit.functions.literals import FULL_INSERT, TUPLE, VALUE, typed_value, value_is_bad
from mirrorkit.sources.line_ranges import DEFAULT_RANGE_BYTES, read_numbered_lines

LINE_COLUMNS = ["dump_file", "line_no", "line"]

# Folder timestamp of an export path ``exports/<YYYYMMDDTHHMM>/<table>.<chunk>.sql``.
EXPORT_STAMP = r"(?:^|/)(\d{8}T\d{4})/"
CHUNK_NUMBER = r"\.(\d+)\.sql$"


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the dump files under ``path`` with their file and 1-based line number.

    Each file is read whole to number its lines, so one file must fit in a task; dump
    files hold one chunk of a table each.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.regexp_replace("value", r"\r?\n\z", "").alias("value"))
    lines = files.select("dump_file", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    return lines.select("dump_file", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("line", "\r$", "").alias("line"))


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of dump files with splittable reads; line numbers are not known."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"))


def export_stamp(dump_file: F.Column) -> F.Column:
    return F.to_timestamp_ntz(F.regexp_extract(dump_file, EXPORT_STAMP, 1), F.lit("yyyyMMdd'T'HHmm"))


def chunk_number(dump_file: F.Column) -> F.Column:
    digits = F.regexp_extract(dump_file, CHUNK_NUMBER, 1)
    return F.when(digits != "", digits.cast("long"))


# Spark type of a MySQL column type, by pattern on the lower-cased type text.
_TYPE_RULES = [
    (r"^tinyint\(1\)$", "tinyint"),
    (r"^tinyint(\(\d+\))?$", "tinyint"),
    (r"^tinyint(\(\d+\))? unsigned", "smallint"),
    (r"^smallint(\(\d+\))?$", "smallint"),
    (r"^smallint(\(\d+\))? unsigned", "int"),
    (r"^mediumint", "int"),
    (r"^int(eger)?(\(\d+\))?$", "int"),
    (r"^int(eger)?(\(\d+\))? unsigned", "bigint"),
    (r"^bigint(\(\d+\))?$", "bigint"),
    (r"^bigint(\(\d+\))? unsigned", "decimal(20,0)"),
    (r"^(float)", "float"),
    (r"^(double|real)", "double"),
    (r"^(char|varchar|tinytext|text|mediumtext|longtext|enum|set|json|time)\b", "string"),
    (r"^(binary|varbinary|tinyblob|blob|mediumblob|longblob|bit)\b", "binary"),
    (r"^datetime", "timestamp_ntz"),
    (r"^timestamp", "timestamp"),
    (r"^date$", "date"),
    (r"^year", "smallint"),
]


def spark_type_of(mysql_type: F.Column) -> F.Column:
    """Spark SQL type name for a MySQL column type; null where none is known."""
    t = F.lower(F.trim(mysql_type))
    dec = F.regexp_extract(t, r"^(?:decimal|numeric)\((\d+),\s*(\d+)\)", 1)
    scale = F.regexp_extract(t, r"^(?:decimal|numeric)\((\d+),\s*(\d+)\)", 2)
    expr = F.when(t.rlike(r"^(decimal|numeric)\(\d+,\s*\d+\)"),
                  F.when(dec.cast("int") <= 38, F.concat(F.lit("decimal("), dec, F.lit(","), scale,
                                                         F.lit(")"))).otherwise(F.lit("string")))
    for pattern, name in _TYPE_RULES:
        expr = expr.when(t.rlike(pattern), F.lit(name))
    return expr


def table_definition(lines: DataFrame, table: str) -> DataFrame:
    """Columns of ``table`` from the first file holding its ``CREATE TABLE``.

    One row per column definition line, in order: ``position, column_name,
    mysql_type`` (as written up to the first NOT, DEFAULT or AUTO_INCREMENT word),
    ``nullable`` and ``spark_type``. Key and index lines are not columns.
    """
    creates = lines.where(F.col("line").startswith(f"CREATE TABLE `{table}`"))
    first = creates.agg(F.min(F.struct("dump_file", "line_no")).alias("_f")).select(
        F.col("_f.dump_file").alias("dump_file"), F.col("_f.line_no").alias("create_line"))
    body = lines.join(F.broadcast(first), "dump_file").where(F.col("line_no") > F.col("create_line"))
    end = body.where(F.col("line").startswith(")")).groupBy("dump_file").agg(
        F.min("line_no").alias("end_line"))
    defs = (body.join(end, "dump_file").where(F.col("line_no") < F.col("end_line"))
            .where(F.col("line").rlike(r"^\s*`")))
    rest = F.regexp_extract("line", r"^\s*`[^`]+`\s+(.*?),?\s*$", 1)
    mysql_type = F.regexp_extract(rest, r"^(.*?)(?:\s+(?:NOT|DEFAULT|AUTO_INCREMENT)\b.*)?$", 1)
    order = Window.partitionBy("dump_file").orderBy("line_no")
    return defs.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.regexp_extract("line", r"^\s*`([^`]+)`", 1).alias("column_name"),
        mysql_type.alias("mysql_type"),
        (~rest.rlike(r"(?i)\bNOT\s+NULL\b")).alias("nullable"),
        spark_type_of(mysql_type).alias("spark_type"),
    )


def schema_from_definition(definition: DataFrame) -> StructType:
    """The Spark schema of a table definition (one small row per column)."""
    rows = definition.orderBy("position").select("column_name", "spark_type").collect()
    if not rows:
        raise ValueError("no CREATE TABLE found for the table")
    unknown = [r[0] for r in rows if r[1] is None]
    if unknown:
        raise ValueError(f"no Spark type for columns {unknown}")
    ddl = ", ".join(f"`{r[0]}` {r[1]}" for r in rows)
    return definition.sparkSession.createDataFrame([], ddl).schema


def insert_statements(lines: DataFrame, table: str | None = None) -> DataFrame:
    """INSERT lines with ``table_name``, ``complete`` and their row ``tuples``."""
    ins = lines.where(F.col("line").startswith("INSERT INTO"))
    ins = ins.withColumn("table_name", F.regexp_extract("line", r"^INSERT INTO `([^`]+)`", 1))
    if table is not None:
        # A line cut off inside the name belongs to the table whose name it may have begun.
        cut = F.lit(f"INSERT INTO `{table}`").startswith(F.col("line"))
        ins = ins.withColumn("table_name", F.when(cut, table).otherwise(F.col("table_name")))
        ins = ins.where(F.col("table_name") == table)
    complete = F.col("line").rlike(FULL_INSERT)
    return ins.withColumn("complete", complete).withColumn(
        "tuples", F.when(complete, F.regexp_extract_all("line", F.lit(TUPLE), 0)))


def _values(tuple_text: F.Column) -> F.Column:
    inner = F.substring(tuple_text, F.lit(2), F.length(tuple_text) - F.lit(2))
    return F.regexp_extract_all(inner, F.lit(VALUE), 0)


def classify_statements(lines: DataFrame, schema: StructType, table: str | None = None) -> DataFrame:
    """INSERT lines with a ``reason`` they cannot load, null for good ones.

    Reasons, first that applies: ``incomplete_statement`` (the line ends before its
    closing ``);``), ``wrong_width`` (a tuple's value count differs from the column
    count) and ``bad_value`` (a value does not convert to its column type).
    """
    n = len(schema.fields)
    st = insert_statements(lines, table).withColumn(
        "_vals", F.transform("tuples", lambda t: _values(t)))
    wrong_width = F.exists("_vals", lambda v: F.size(v) != n)

    def bad_tuple(v):
        flag = F.lit(False)
        for i, f in enumerate(schema.fields):
            flag = flag | value_is_bad(F.get(v, i), f.dataType)
        return flag

    bad_value = F.exists("_vals", bad_tuple)
    reason = (F.when(~F.col("complete"), F.lit("incomplete_statement"))
              .when(wrong_width, F.lit("wrong_width"))
              .when(bad_value, F.lit("bad_value")))
    return st.withColumn("reason", reason)


def decode_rows(lines: DataFrame, schema: StructType, table: str | None = None,
                strict: bool = True, keep_position: bool = False) -> DataFrame:
    """One typed row per tuple of every complete INSERT line.

    Lines cut off before their end contribute no rows. With ``strict``, a tuple of the
    wrong width or a value that does not convert fails the job instead of loading.
    """
    st = insert_statements(lines, table).where(F.col("complete"))
    # Values are split inside the generator, so each tuple is split once however many
    # column expressions read it.
    rows = st.select("dump_file", "line_no",
                     F.posexplode(F.transform("tuples", _values)).alias("tuple_no", "_v"))
    n = len(schema.fields)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_v"), i)
        value = typed_value(raw, f.dataType)
        if strict:
            bad = value_is_bad(raw, f.dataType)
            if i == 0:
                bad = bad | (F.size("_v") != n)
            value = F.when(bad, F.raise_error(F.concat(
                F.lit(f"dump value does not load into column {f.name}: "),
                F.coalesce(raw, F.lit("<missing>"))))).otherwise(value)
        cols.append(value.alias(f.name))
    if keep_position:
        cols = [F.col("dump_file"), F.col("line_no"), F.col("tuple_no")] + cols
    return rows.select(*cols)


def quarantine(lines: DataFrame, schema: StructType, table: str | None = None) -> DataFrame:
    """INSERT lines that cannot load: ``dump_file, line_no, reason``."""
    return (classify_statements(lines, schema, table).where(F.col("reason").isNotNull())
            .select("dump_file", "line_no", "reason"))


def accepted_lines(lines: DataFrame, schema: StructType, table: str | None = None) -> DataFrame:
    """The INSERT lines that load, as dump lines."""
    return (classify_statements(lines, schema, table).where(F.col("reason").isNull())
            .select(*LINE_COLUMNS))


def latest_rows(lines: DataFrame, schema: StructType, key: str, table: str | None = None) -> DataFrame:
    """One row per key, from the most recent export of its chunk.

    Ties in export time go to the greater file path, then the larger line number,
    then the later tuple on the line. The choice is an aggregation, so re-exported
    chunks are reduced before the shuffle.
    """
    rows = decode_rows(lines, schema, table, keep_position=True).withColumn(
        "_export_at", export_stamp(F.col("dump_file")))
    names = [f.name for f in schema.fields]
    best = rows.groupBy(key).agg(F.max(F.struct(
        "_export_at", "dump_file", "line_no", "tuple_no", F.struct(*names).alias("_row"))).alias("_b"))
    return best.select(*[F.col(f"_b._row.{n}").alias(n) for n in names])


def file_checks(lines: DataFrame) -> DataFrame:
    """Per dump file: table, chunk, export time, statements, rows and completeness."""
    is_insert = F.col("line").startswith("INSERT INTO")
    complete = F.col("line").rlike(FULL_INSERT)
    tuples = F.when(is_insert & complete, F.size(F.regexp_extract_all("line", F.lit(TUPLE), 0)))
    non_empty = F.length(F.trim(F.col("line"))) > 0
    per_file = lines.groupBy("dump_file").agg(
        F.min(F.when(is_insert, F.regexp_extract("line", r"^INSERT INTO `([^`]+)`", 1))).alias("table_name"),
        F.max(F.col("line").startswith("CREATE TABLE")).alias("has_create"),
        F.count(F.when(is_insert, 1)).alias("insert_lines"),
        F.coalesce(F.sum(tuples), F.lit(0)).cast("long").alias("tuples"),
        F.count(F.when(is_insert & ~complete, 1)).alias("_cut"),
        F.max(F.when(non_empty, F.struct("line_no", "line"))).alias("_last"),
    )
    done = F.coalesce(F.col("_last.line").startswith("-- Dump completed"), F.lit(False))
    return per_file.select(
        "dump_file",
        chunk_number(F.col("dump_file")).alias("chunk"),
        export_stamp(F.col("dump_file")).alias("export_at"),
        "table_name", "has_create", "insert_lines", "tuples",
        ((F.col("_cut") == 0) & done).alias("complete"),
    )


def read_dump_ranges(spark: SparkSession, path: str, table: str, range_bytes: int = DEFAULT_RANGE_BYTES) -> DataFrame:
    """Typed rows of ``table`` from one dump file of any size, read by many tasks at once.

    ``file_line_no`` and ``tuple_no``, both from 1, tell where in the file a row stands. The table's
    definition is taken from the file itself, in a pass that keeps no INSERT line.
    """
    lines = read_numbered_lines(spark, path, range_bytes).select(F.lit(path).alias("dump_file"), "line_no", "line")
    others = lines.where(~F.col("line").startswith("INSERT INTO")).checkpoint()
    rows = decode_rows(lines, schema_from_definition(table_definition(others, table)), table, keep_position=True)
    return rows.select(F.col("line_no").alias("file_line_no"), (F.col("tuple_no") + 1).alias("tuple_no"),
                       *rows.columns[3:])
