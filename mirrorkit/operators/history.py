"""Every past version of a customer with its period of validity, rebuilt from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.operators.changes import SHOPPER_COLUMNS, SHOPPER_IMAGE_SCHEMA

HISTORY_COLUMNS = ["shopper_id", "version", "valid_from", "valid_to", *SHOPPER_COLUMNS[1:]]


def shopper_history(base: DataFrame, log: DataFrame) -> DataFrame:
    """One row per shopper and version: the base row, then one for each insert or update.

    A version is valid from its commit until the key's next change, a delete included. Of
    changes of one key committed at the same time the one with the largest change_id counts.
    Changes are ordered within each key and day, and days within each key, so a key that
    changes all the time is ordered by many tasks.
    """
    counted = log.where(F.col("source_table") == "shopper").groupBy("row_key", "commit_ts").agg(
        F.max(F.struct("change_id", "op", "row_image")).alias("c")).select(
        "row_key", "commit_ts", F.to_date("commit_ts").alias("day"), "c.op", "c.row_image")
    is_version = F.when(F.col("op") != "DELETE", 1)

    in_order = Window.partitionBy("key").orderBy("on_day")
    days = counted.groupBy(F.col("row_key").alias("key"), F.col("day").alias("on_day")).agg(
        F.min("commit_ts").alias("first_ts"), F.count(is_version).alias("versions"))
    earlier = F.sum("versions").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("key", "on_day", F.lead("first_ts").over(in_order).alias("next_day_ts"),
                       F.coalesce(earlier, F.lit(0)).alias("earlier"))
    known = base.select(F.col("shopper_id").alias("key"), F.lit(1).alias("base_version")).distinct()
    days = days.join(known, "key", "left")

    in_day = Window.partitionBy("row_key", "day").orderBy("commit_ts")
    changed = counted.select(
        "*", F.lead("commit_ts").over(in_day).alias("next_ts"), F.count(is_version).over(in_day).alias("of_day"),
        F.from_json("row_image", SHOPPER_IMAGE_SCHEMA).alias("image")).where("op != 'DELETE'")
    changed = changed.join(days, (F.col("row_key") == F.col("key")) & (F.col("day") == F.col("on_day"))).select(
        F.col("row_key").alias("shopper_id"),
        (F.coalesce("base_version", F.lit(0)) + F.col("earlier") + F.col("of_day")).cast("int").alias("version"),
        F.col("commit_ts").alias("valid_from"), F.coalesce("next_ts", "next_day_ts").alias("valid_to"),
        *[F.col(f"image.{c}").alias(c) for c in SHOPPER_COLUMNS[1:-1]],
        F.col("image.date_upd").cast("timestamp_ntz").alias("date_upd"))

    first_change = counted.groupBy(F.col("row_key").alias("shopper_id")).agg(F.min("commit_ts").alias("valid_to"))
    first = base.select(*SHOPPER_COLUMNS).join(first_change, "shopper_id", "left").withColumns(
        {"version": F.lit(1), "valid_from": F.lit(None).cast("timestamp_ntz")})
    return first.select(*HISTORY_COLUMNS).unionByName(changed)


SHOPPER_HISTORY_SQL = """
WITH counted AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key, commit_ts ORDER BY change_id DESC) AS rn
                 FROM change_log WHERE source_table = 'shopper') c
  WHERE rn = 1),
ordered AS (
  SELECT *, lead(commit_ts) OVER w AS next_ts, COUNT(*) FILTER (WHERE op <> 'DELETE') OVER w AS n
  FROM counted WINDOW w AS (PARTITION BY row_key ORDER BY commit_ts))
SELECT shopper_id, 1 AS version, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT MIN(commit_ts) FROM counted WHERE row_key = shopper_id) AS valid_to,
       shop_id, email, first_name, newsletter, optin, active, deleted, date_upd
FROM shopper
UNION ALL
SELECT row_key, CAST(n + CASE WHEN row_key IN (SELECT shopper_id FROM shopper) THEN 1 ELSE 0 END AS INTEGER),
       commit_ts, next_ts, CAST(json_extract_string(row_image, '$.shop_id') AS INTEGER),
       json_extract_string(row_image, '$.email'), json_extract_string(row_image, '$.first_name'),
       CAST(json_extract_string(row_image, '$.newsletter') AS TINYINT),
       CAST(json_extract_string(row_image, '$.optin') AS TINYINT),
       CAST(json_extract_string(row_image, '$.active') AS TINYINT),
       CAST(json_extract_string(row_image, '$.deleted') AS TINYINT),
       CAST(json_extract_string(row_image, '$.date_upd') AS TIMESTAMP)
FROM ordered WHERE op <> 'DELETE'
"""
