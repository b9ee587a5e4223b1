"""Row-change feeds: deduplication, latest change per key, and applying changes.

A feed row says that ``row_key`` of ``source_table`` was inserted, updated or deleted at
``commit_ts``; ``row_image`` is the row after the change as JSON text (null for
deletes). Records can be delivered twice and arrive late, so the order of arrival,
log file and position never decide anything: the last change per key is the one with
the largest ``(commit_ts, change_id)``.

Per-key reductions are aggregations, so a key that changes very often is reduced to
one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMNS = ["change_id", "source_table", "op", "row_key", "commit_ts", "arrival_ts",
                  "row_image", "log_file", "log_pos"]

# Fields of the shopper row image and of the shopper copy built from it.
SHOPPER_IMAGE_SCHEMA = ("shopper_id bigint, shop_id int, email string, first_name string, "
                        "newsletter tinyint, optin tinyint, active tinyint, deleted tinyint, "
                        "date_upd string")
SHOPPER_COLUMNS = ["shopper_id", "shop_id", "email", "first_name", "newsletter", "optin",
                   "active", "deleted", "date_upd"]

# Fields of the order row image; total_paid travels as text to keep it exact.
ORDER_IMAGE_SCHEMA = "order_id bigint, current_state int, valid tinyint, total_paid string, date_upd string"
ORDER_COLUMNS = ["order_id", "current_state", "valid", "total_paid", "date_upd"]
ORDER_TYPES = {"total_paid": "decimal(20,6)"}


def dedupe_changes(log: DataFrame) -> DataFrame:
    """One row per change_id: the copy that arrived first (then smallest file, position)."""
    rest = [c for c in CHANGE_COLUMNS if c not in ("change_id", "arrival_ts", "log_file", "log_pos")]
    first = log.groupBy("change_id").agg(
        F.min(F.struct("arrival_ts", "log_file", "log_pos", *rest)).alias("_c"))
    return first.select("change_id", *[F.col(f"_c.{c}").alias(c) for c in CHANGE_COLUMNS[1:]])


def latest_changes(log: DataFrame, source_table: str, as_of: str | None = None) -> DataFrame:
    """Per row_key of ``source_table``: the last change committed (up to ``as_of``)."""
    rows = log.where(F.col("source_table") == source_table)
    if as_of is not None:
        rows = rows.where(F.col("commit_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    last = rows.groupBy("row_key").agg(
        F.max(F.struct("commit_ts", "change_id", "op", "row_image")).alias("_c"))
    return last.select("row_key", *[F.col(f"_c.{c}").alias(c)
                                    for c in ("commit_ts", "change_id", "op", "row_image")])


def image_rows(latest: DataFrame, key: str, image_schema: str, columns: list[str],
               types: dict[str, str] | None = None, ts_type: str = "timestamp_ntz") -> DataFrame:
    """Rows of the non-delete changes, parsed from their JSON images, keyed by row_key."""
    types = types or {}
    parsed = latest.where(F.col("op") != "DELETE").select(
        F.col("row_key").alias("_key"), F.from_json("row_image", image_schema).alias("_img"))
    out = []
    for c in columns:
        if c == key:
            out.append(F.col("_key").alias(c))
        elif c == "date_upd":
            out.append(F.col(f"_img.{c}").cast(ts_type).alias(c))
        elif c in types:
            out.append(F.col(f"_img.{c}").cast(types[c]).alias(c))
        else:
            out.append(F.col(f"_img.{c}").alias(c))
    return parsed.select(*out)


def deleted_keys(latest: DataFrame, key: str) -> DataFrame:
    return latest.where(F.col("op") == "DELETE").select(F.col("row_key").alias(key))


def apply_latest(base: DataFrame, latest: DataFrame, key: str, image_schema: str,
                 columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Base rows of unchanged keys plus the images of keys whose last change is no delete."""
    kept = base.select(*columns).join(latest.select(F.col("row_key").alias(key)), key, "left_anti")
    return kept.unionByName(image_rows(latest, key, image_schema, columns, types))


def snapshot_as_of(base: DataFrame, log: DataFrame, as_of: str) -> DataFrame:
    """The shopper copy as it stood at ``as_of``: base plus changes committed by then."""
    latest = latest_changes(log, "shopper", as_of)
    return apply_latest(base, latest, "shopper_id", SHOPPER_IMAGE_SCHEMA, SHOPPER_COLUMNS)


def common_cut(log: DataFrame, tables: Sequence[str]) -> str | None:
    """The latest moment, as text, that the feeds of all ``tables`` have reached; None without records.

    A feed reaches to its latest commit. Tables without any record don't hold the others back.
    """
    reaches = log.where(F.col("source_table").isin(*tables)).groupBy("source_table").agg(F.max("commit_ts").alias("reach"))
    return reaches.agg(F.min("reach").cast("string")).first()[0]


def late_change_report(log: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per table and commit date: changes, late changes and the largest delay."""
    # Of records that share a change id, the one that arrived first counts, with all its fields.
    first = log.groupBy("change_id").agg(F.min(F.struct("arrival_ts", "commit_ts", "source_table")).alias("first"))
    first = first.select("first.*")
    lag = (F.timestamp_diff("MICROSECOND", F.col("commit_ts"), F.col("arrival_ts"))
           .cast("double") / F.lit(1e6))
    return (first.withColumn("_lag", lag)
            .groupBy("source_table", F.to_date("commit_ts").alias("commit_date"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("_lag") > late_after_seconds, 1)).alias("late_changes"),
                 F.max("_lag").alias("max_lag_seconds")))


CHANGE_LOG_DEDUPE_SQL = """
SELECT change_id, source_table, op, row_key, commit_ts, arrival_ts, row_image, log_file, log_pos
FROM (SELECT *, row_number() OVER (PARTITION BY change_id
                                   ORDER BY arrival_ts, log_file, log_pos) AS rn
      FROM change_log) c
WHERE rn = 1
"""

_LAST_SHOPPER_CHANGE = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key
                                              ORDER BY commit_ts DESC, change_id DESC) AS rn
                 FROM change_log WHERE source_table = 'shopper' {extra}) c
  WHERE rn = 1)
SELECT shopper_id, shop_id, email, first_name, newsletter, optin, active, deleted, date_upd
FROM shopper WHERE shopper_id NOT IN (SELECT row_key FROM last)
UNION ALL
SELECT row_key, CAST(json_extract_string(row_image, '$.shop_id') AS INTEGER),
       json_extract_string(row_image, '$.email'), json_extract_string(row_image, '$.first_name'),
       CAST(json_extract_string(row_image, '$.newsletter') AS TINYINT),
       CAST(json_extract_string(row_image, '$.optin') AS TINYINT),
       CAST(json_extract_string(row_image, '$.active') AS TINYINT),
       CAST(json_extract_string(row_image, '$.deleted') AS TINYINT),
       CAST(json_extract_string(row_image, '$.date_upd') AS TIMESTAMP)
FROM last WHERE op <> 'DELETE'
"""

APPLY_CHANGE_LOG_SQL = _LAST_SHOPPER_CHANGE.format(extra="")

SNAPSHOT_AS_OF_SQL = _LAST_SHOPPER_CHANGE.format(
    extra="AND commit_ts <= TIMESTAMP '2024-11-15 00:00:00'")

APPLY_ORDER_CHANGES_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key
                                              ORDER BY commit_ts DESC, change_id DESC) AS rn
                 FROM change_log WHERE source_table = 'shop_order') c
  WHERE rn = 1)
SELECT order_id, current_state, valid, total_paid, date_upd
FROM shop_order WHERE order_id NOT IN (SELECT row_key FROM last)
UNION ALL
SELECT row_key, CAST(json_extract_string(row_image, '$.current_state') AS INTEGER),
       CAST(json_extract_string(row_image, '$.valid') AS TINYINT),
       CAST(json_extract_string(row_image, '$.total_paid') AS DECIMAL(20,6)),
       CAST(json_extract_string(row_image, '$.date_upd') AS TIMESTAMP)
FROM last WHERE op <> 'DELETE'
"""

LATE_CHANGE_REPORT_SQL = """
WITH c AS (SELECT * FROM change_log
           QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, commit_ts, source_table) = 1)
SELECT source_table, CAST(commit_ts AS DATE) AS commit_date, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(commit_ts) > 3600000000) AS late_changes,
       MAX((epoch_us(arrival_ts) - epoch_us(commit_ts)) / 1e6) AS max_lag_seconds
FROM c GROUP BY 1, 2
"""
