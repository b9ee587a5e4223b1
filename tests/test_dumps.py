"""Dump text: exact round trips, a hand-written dump, quarantine and a brute-force decoder."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mirrorkit.operators.compare import sync_report
from mirrorkit.operators.dump_export import insert_lines, read_dump, write_dump
from mirrorkit.plans import dump_jobs
from mirrorkit.session import fresh_folder
from mirrorkit.sources import dumps

ESCAPES = {"0": "\x00", "'": "'", '"': '"', "b": "\b", "n": "\n", "r": "\r", "t": "\t",
           "Z": "\x1a", "\\": "\\"}


def brute_force_tuples(line: str) -> list[list[str | None]] | None:
    """Decode one INSERT line character by character; None if it is cut off."""
    head = line.index(" VALUES ") + len(" VALUES ")
    i, rows = head, []
    while True:
        if i >= len(line) or line[i] != "(":
            return None
        i += 1
        row: list[str | None] = []
        while True:
            if i >= len(line):
                return None
            if line[i] == "'":
                i += 1
                buf = []
                while True:
                    if i >= len(line):
                        return None
                    ch = line[i]
                    if ch == "\\":
                        if i + 1 >= len(line):
                            return None
                        buf.append(ESCAPES.get(line[i + 1], line[i + 1]))
                        i += 2
                    elif ch == "'":
                        i += 1
                        break
                    else:
                        buf.append(ch)
                        i += 1
                row.append("".join(buf))
            else:
                j = i
                while j < len(line) and line[j] not in ",)":
                    j += 1
                if j >= len(line):
                    return None
                tok = line[i:j]
                row.append(None if tok == "NULL" else tok)
                i = j
            if line[i] == ",":
                i += 1
                continue
            if line[i] == ")":
                i += 1
                break
        rows.append(row)
        if line[i:i + 1] == ",":
            i += 1
            continue
        return rows if line[i:].strip() == ";" else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    return str(v)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_load_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{path}/dump_line.parquet")
    want = []
    for r in lines.where(F.col("line").startswith("INSERT INTO")).collect():
        for row in brute_force_tuples(r["line"]) or []:
            want.append(tuple(None if v in ("0000-00-00 00:00:00",) else v for v in row))
    got = dump_jobs.dump_load_table(spark, path).collect()
    got_text = sorted((tuple(_text(v) for v in r) for r in got), key=repr)
    want = sorted(want, key=repr)
    assert len(got_text) == len(want)
    assert got_text == want


def test_definition_of_address(spark, sf001):
    rows = dump_jobs.dump_schema_from_ddl(spark, sf001).orderBy("position").collect()
    assert len(rows) == 19
    by_name = {r["column_name"]: r for r in rows}
    assert (by_name["id_address"]["mysql_type"], by_name["id_address"]["spark_type"]) == (
        "int(10) unsigned", "bigint")
    assert by_name["id_address"]["nullable"] is False
    assert by_name["latitude"]["spark_type"] == "decimal(13,8)"
    assert by_name["active"]["spark_type"] == "tinyint"
    assert by_name["other"]["mysql_type"] == "text" and by_name["other"]["nullable"] is True
    assert by_name["date_upd"]["spark_type"] == "timestamp_ntz"
    assert [r["column_name"] for r in rows][:3] == ["id_address", "id_customer", "iso_country"]


# A hand-written dump, made up for this test: quotes, a semicolon and a tuple separator
# inside text, the word NULL as text, and a zero date.
SAMPLE_DUMP = [
    "-- sample dump",
    "/*!40101 SET NAMES utf8 */;",
    "DROP TABLE IF EXISTS `item`;",
    "CREATE TABLE `item` (",
    "  `id` int(10) unsigned NOT NULL,",
    "  `name` varchar(64) DEFAULT NULL,",
    "  `price` decimal(10,2) DEFAULT NULL,",
    "  `added` datetime DEFAULT NULL,",
    "  PRIMARY KEY (`id`)",
    ") ENGINE=InnoDB;",
    "LOCK TABLES `item` WRITE;",
    "INSERT INTO `item` VALUES (1,'O\\'x),(y;',9.50,'2024-02-29 10:00:00'),"
    "(2,NULL,NULL,'0000-00-00 00:00:00');",
    "INSERT INTO `item` VALUES (3,'NULL',-0.01,NULL);",
    "INSERT INTO `item` VALUES (4,'cut',1.00,'2024-0",
    "INSERT INTO `item` VALUES (5,'narrow');",
    "INSERT INTO `item` VALUES (6,'bad',abc,NULL);",
    "UNLOCK TABLES;",
]


def sample_lines(spark):
    rows = [("exports/20240101T0000/item.0.sql", i + 1, line) for i, line in enumerate(SAMPLE_DUMP)]
    return spark.createDataFrame(rows, "dump_file string, line_no int, line string")


def test_hand_written_dump(spark):
    lines = sample_lines(spark)
    schema = dumps.schema_from_definition(dumps.table_definition(lines, "item"))
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("id", "bigint"), ("name", "string"), ("price", "decimal(10,2)"), ("added", "timestamp_ntz")]
    good = dumps.accepted_lines(lines, schema, "item")
    got = sorted(tuple(r) for r in dumps.decode_rows(good, schema, "item").collect())
    assert got == [
        (1, "O'x),(y;", decimal.Decimal("9.50"), dt.datetime(2024, 2, 29, 10, 0)),
        (2, None, None, None),
        (3, "NULL", decimal.Decimal("-0.01"), None),
    ]
    bad = sorted(tuple(r) for r in dumps.quarantine(lines, schema, "item").collect())
    assert bad == [("exports/20240101T0000/item.0.sql", 14, "incomplete_statement"),
                   ("exports/20240101T0000/item.0.sql", 15, "wrong_width"),
                   ("exports/20240101T0000/item.0.sql", 16, "bad_value")]


def test_strict_load_refuses_bad_tuples(spark):
    lines = sample_lines(spark)
    schema = dumps.schema_from_definition(dumps.table_definition(lines, "item"))
    with pytest.raises(PySparkException):
        dumps.decode_rows(lines, schema, "item").collect()


def test_file_check_flags_cut_file(spark):
    row = dumps.file_checks(sample_lines(spark)).first()
    assert (row["table_name"], row["chunk"], row["has_create"], row["insert_lines"]) == (
        "item", 0, True, 5)
    assert row["tuples"] == 2 + 1 + 1 + 1
    assert row["export_at"] == dt.datetime(2024, 1, 1)
    assert row["complete"] is False


def test_file_check_on_real_dumps(spark, sf001):
    rows = dump_jobs.dump_file_check(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/dump_line.parquet")
    assert {r["dump_file"] for r in rows} == {r[0] for r in lines.select("dump_file").distinct().collect()}
    total = sum(len(brute_force_tuples(r["line"]) or [])
                for r in lines.where(F.col("line").startswith("INSERT INTO")).collect())
    assert sum(r["tuples"] for r in rows) == total


def test_round_trip_is_exact(spark, sf001):
    src = spark.read.parquet(f"{sf001}/shopper.parquet")
    back = dump_jobs.dump_round_trip(spark, sf001)
    assert back.schema == src.schema
    assert sync_report(src, back, "shopper").first()["in_sync"]


def test_edge_values_round_trip(spark):
    # Made-up edge values: quotes, escapes, control characters, extremes and nulls.
    texts = ["", "NULL", "O'x", "x),(y", "DELIMITER z", "é😀", "\\n", "a\nb", ";\n", "end\\",
             "cr\r", "nul\x00", "ctrlz\x1a", 'q"q', "\\\\'"]
    rows = [(i, t, decimal.Decimal("99999999999999.999999") if i % 2 else decimal.Decimal("-0.000001"),
             [0.1, 1e-300, 1e300][i % 3], bool(i % 2), dt.date(2024, 2, 29),
             dt.datetime(2024, 3, 31, 2, 30, 0, 1), bytes([0, 0x27, 0x5C, 0xFF]) if i % 2 else b"")
            for i, t in enumerate(texts)]
    rows += [(None,) * 8, (-(2 ** 63), "dup", None, None, None, None, None, None)] + [
        (2 ** 63 - 1, "dup", None, None, None, None, None, None)] * 2
    schema = ("id bigint, txt string, amount decimal(20,6), ratio double, flag boolean, day date, "
              "seen timestamp_ntz, payload binary")
    df = spark.createDataFrame(rows, schema)
    for per_insert in (1, 4):
        folder = fresh_folder(spark, "edge_dump")
        write_dump(df, folder, "edge", rows_per_insert=per_insert)
        back = read_dump(spark, folder, "edge")
        assert back.schema == df.schema
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_export_refuses_nan(spark):
    df = spark.createDataFrame([(1, float("nan"))], "id int, r double")
    with pytest.raises(PySparkException):
        insert_lines(df, "t", 1).collect()


def test_export_lines_match_hand_encoding(spark, sf001):
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, str):
            for a, b in [("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"),
                         ("\x00", "\\0"), ("\x1a", "\\Z")]:
                v = v.replace(a, b)
            return f"'{v}'"
        return str(v)

    rows = spark.read.parquet(f"{sf001}/storefront.parquet").collect()
    want = [f"INSERT INTO `storefront` VALUES ({','.join(lit(v) for v in r)});" for r in rows]
    got = [r[0] for r in dump_jobs.dump_export_table(spark, sf001).collect()]
    assert sorted(got) == sorted(want)
    assert any("NULL" in line for line in got)


def test_latest_keeps_newest_export(spark):
    head = [
        "CREATE TABLE `item` (",
        "  `id` int NOT NULL,",
        "  `name` varchar(9) DEFAULT NULL,",
        ") ENGINE=InnoDB;",
    ]
    rows = [("exports/20240101T0000/item.0.sql", i + 1, x) for i, x in enumerate(head)]
    rows += [("exports/20240101T0000/item.0.sql", 9, "INSERT INTO `item` VALUES (1,'old'),(2,'b');"),
             ("exports/20240108T0000/item.0.sql", 3, "INSERT INTO `item` VALUES (1,'new');"),
             ("exports/20240108T0000/item.0.sql", 4, "INSERT INTO `item` VALUES (1,'newer'),(1,'last');")]
    lines = spark.createDataFrame(rows, "dump_file string, line_no int, line string")
    schema = dumps.schema_from_definition(dumps.table_definition(lines, "item"))
    got = sorted(tuple(r) for r in dumps.latest_rows(lines, schema, "id", "item").collect())
    assert got == [(1, "last"), (2, "b")]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_latest_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{path}/dump_line.parquet")
    best = {}
    for r in lines.where(F.col("line").startswith("INSERT INTO")).collect():
        stamp = r["dump_file"].split("/")[-2]
        for pos, row in enumerate(brute_force_tuples(r["line"]) or []):
            rank = (stamp, r["dump_file"], r["line_no"], pos)
            key = int(row[0])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, tuple(None if v == "0000-00-00 00:00:00" else v for v in row))
    got = dump_jobs.dump_load_latest(spark, path).collect()
    assert len(got) == len(best)
    assert {int(r[0]): tuple(_text(v) for v in r) for r in got} == {k: v[1] for k, v in best.items()}
