"""Checks that a target copy agrees with its source.

The sync report tags each side, unions them and groups by the whole row, so both sides
are shuffled once, with partial aggregation collapsing repeated rows before the shuffle.
Grouping treats nulls as equal and compares text byte for byte. Comparisons by key and by
key range use a 256-bit digest of each row instead, so long rows are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.operators.sinks import schema_columns

SRC, TGT = "_src_n", "_tgt_n"


def _comparable(df: DataFrame) -> DataFrame:
    """Map columns that cannot be grouped (maps) to their JSON text."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _same_columns(source: DataFrame, target: DataFrame) -> None:
    if schema_columns(source.schema) != schema_columns(target.schema):
        raise ValueError("source and target have different columns; see schema_drift")


# Nested values are compared as JSON that keeps nulls and microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_digest(df: DataFrame, columns: list[str]) -> F.Column:
    """SHA-256 of a row's values as hex text; equal rows, nulls included, have equal digests.

    Every value is written with its length before it and a null as a mark of its own, so
    values cannot run into their neighbours.
    """
    fields = []
    for name in columns:
        value, kind = F.col(name), df.schema[name].dataType.typeName()
        if kind in ("float", "double"):
            text = (value + F.lit(0.0)).cast("string")  # minus zero equals zero
        elif kind == "timestamp":
            text = F.unix_micros(value).cast("string")
        elif kind == "binary":
            text = F.hex(value)
        elif kind in ("array", "struct", "map"):
            text = F.to_json(value, JSON_OPTIONS)
        else:
            text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(F.lit(""), *fields), 256)


def row_counts_both_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per distinct whole row: how often it occurs in the source and the target."""
    _same_columns(source, target)
    s = _comparable(source).withColumns({SRC: F.lit(1), TGT: F.lit(0)})
    t = _comparable(target).withColumns({SRC: F.lit(0), TGT: F.lit(1)})
    keys = [c for c in s.columns if c not in (SRC, TGT)]
    both = s.unionByName(t)
    return both.groupBy(*keys).agg(F.sum(SRC).alias(SRC), F.sum(TGT).alias(TGT))


def sync_report(source: DataFrame, target: DataFrame, table_name: str) -> DataFrame:
    """Row counts of both sides, rows missing from and extra in the target, and in_sync."""
    counts = row_counts_both_sides(source, target)
    return counts.agg(
        F.sum(SRC).alias("source_rows"),
        F.sum(TGT).alias("target_rows"),
        F.sum(F.greatest(F.col(SRC) - F.col(TGT), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col(TGT) - F.col(SRC), F.lit(0))).alias("extra_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("source_rows", "target_rows", "missing_rows", "extra_rows")],
    ).withColumn("in_sync", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


def replica_diff_by_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Classify every key as same, changed, duplicated, missing or extra.

    The source is expected to hold one row per key. Target rows are compared to the
    source row of their key over all columns, nulls equal to nulls.
    """
    cols = [c for c in source.columns if c != key]
    _same_columns(source, target)
    s = source.select(key, row_digest(source, cols).alias("_r"),
                      F.lit(1).alias("_sn"), F.lit(0).alias("_tn"))
    t = target.select(key, row_digest(target, cols).alias("_r"),
                      F.lit(0).alias("_sn"), F.lit(1).alias("_tn"))
    # Two aggregations, both combined map-side: the first collapses repeated rows, the
    # second collapses a key with many different rows, so neither a large group of
    # copies nor a hot key reaches one reducer whole.
    both = s.unionByName(t)
    rows = both.groupBy(key, "_r").agg(F.sum("_sn").alias("_sn"), F.sum("_tn").alias("_tn"))
    per_key = rows.groupBy(key).agg(
        F.max((F.col("_sn") > 0).cast("int")).alias("_in_src"),
        F.sum("_tn").alias("replica_rows"),
        F.coalesce(F.sum(F.when(F.col("_sn") > 0, F.col("_tn"))), F.lit(0)).alias("_equal"),
    )
    status = (
        F.when(F.col("replica_rows") == 0, "missing")
        .when(F.col("_in_src") == 0, "extra")
        .when((F.col("replica_rows") == 1) & (F.col("_equal") == 1), "same")
        .when((F.col("replica_rows") > 1) & (F.col("_equal") == F.col("replica_rows")), "duplicated")
        .otherwise("changed")
    )
    return per_key.select(key, status.alias("status"), F.col("replica_rows").cast("long"))


def chunk_checksums(source: DataFrame, target: DataFrame, key: str,
                    width: int = 10_000) -> DataFrame:
    """Per key range ``[chunk_start, chunk_start + width)``: row counts and whether they differ.

    Each task adds up the digests of its rows per range, source rows counting up and target
    rows down, so one small row per range and task is shuffled. Sums that end at zero mean
    that both sides hold the same rows equally often.
    """
    _same_columns(source, target)
    start = (F.floor((F.col(key) - 1) / F.lit(width)) * width + 1).cast("long")

    def side(df: DataFrame, sign: int) -> DataFrame:
        digest = df.select(start.alias("chunk_start"), row_digest(df, df.columns).alias("_d"))
        parts = [(F.conv(F.substring("_d", 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)") * F.lit(sign))
                 .cast("decimal(38,0)").alias(f"_d{i}") for i in range(4)]
        return digest.select("chunk_start", F.lit(int(sign > 0)).alias(SRC),
                             F.lit(int(sign < 0)).alias(TGT), *parts)

    totals = side(source, 1).unionByName(side(target, -1)).groupBy("chunk_start").agg(
        F.sum(SRC).cast("long").alias("source_rows"), F.sum(TGT).cast("long").alias("target_rows"),
        *[F.sum(f"_d{i}").alias(f"_d{i}") for i in range(4)])
    differs = F.col("source_rows") != F.col("target_rows")
    for i in range(4):
        differs = differs | (F.col(f"_d{i}") != 0)
    return totals.select("chunk_start", "source_rows", "target_rows", differs.alias("differs"))


def schema_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Added, dropped, retyped, moved and unchanged columns between two schemas."""
    s = {n: (i + 1, t) for i, (n, t) in enumerate(schema_columns(source.schema))}
    t = {n: (i + 1, ty) for i, (n, ty) in enumerate(schema_columns(target.schema))}
    rows = []
    for name in list(s) + [n for n in t if n not in s]:
        sp, st = s.get(name, (None, None))
        tp, tt = t.get(name, (None, None))
        if tp is None:
            status = "added"
        elif sp is None:
            status = "dropped"
        elif st != tt:
            status = "retyped"
        elif sp != tp:
            status = "moved"
        else:
            status = "same"
        rows.append((name, st, tt, sp, tp, status))
    return source.sparkSession.createDataFrame(
        rows, "column_name string, source_type string, target_type string, "
              "source_position int, target_position int, status string")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, row count, nulls and exact distinct non-null values.

    Every column has an aggregation of its own that reads only that column: distinct
    counts of many columns in one aggregation would copy each row once per column.
    """
    profiles = []
    for i, name in enumerate(df.columns):
        value = F.col("_v")
        counts = df.select(F.col(name).alias("_v")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(value).alias("_filled"),
            F.count_distinct(value).alias("distinct_count"))
        profiles.append(counts.select(
            F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), "rows",
            (F.col("rows") - F.col("_filled")).alias("null_count"), "distinct_count"))
    return reduce(DataFrame.unionByName, profiles)


def seconds_between(start: F.Column, end: F.Column) -> F.Column:
    """``end - start`` in seconds with microseconds, for timestamps with or without zone."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def replica_lag(source: DataFrame, target: DataFrame, key: str, updated: str,
                table_name: str) -> DataFrame:
    """Latest update time on each side, their difference, and keys whose copy is older."""
    s_max = source.agg(F.max(updated)).first()[0]
    t_max = target.agg(F.max(updated)).first()[0]
    t_key = target.groupBy(key).agg(F.max(updated).alias("_t_upd"))
    stale = (source.select(key, F.col(updated).alias("_s_upd")).join(t_key, key)
             .where(F.col("_t_upd") < F.col("_s_upd")).count())
    spark = source.sparkSession
    ts_type = source.schema[updated].dataType.simpleString()
    row = spark.createDataFrame(
        [(table_name, s_max, t_max, int(stale))],
        f"table_name string, source_max_upd {ts_type}, target_max_upd {ts_type}, stale_keys bigint")
    return row.select(
        "table_name", "source_max_upd", "target_max_upd",
        seconds_between(F.col("target_max_upd"), F.col("source_max_upd")).alias("lag_seconds"),
        "stale_keys",
    )


def beta_share(x: float, a: float, b: float) -> float:
    """The share of a beta(a, b) distribution below ``x``, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    total, m, change = d, 1, 0.0
    while abs(change - 1) > 1e-13:
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + term * d), 1 + term / c
            change = c * d
            total *= change
        m += 1
    return front * total


def exact_interval(k: int, n: int, miss: float = 0.05) -> tuple[float, float]:
    """The Clopper-Pearson interval of a share ``k / n``; it misses in at most ``miss`` of cases."""
    def bound(share: float, a: float, b: float) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if beta_share(middle, a, b) < share else (low, middle)
        return (low + high) / 2

    return (bound(miss / 2, k, n - k + 1) if k else 0.0,
            bound(1 - miss / 2, k + 1, n - k) if k < n else 1.0)


def sampled_replica_check(source: DataFrame, target: DataFrame, fraction: float = 0.01,
                          seed: int = 7) -> DataFrame:
    """Share of sampled source rows that no target row equals, with a 95% interval.

    A source row is in the sample if a seeded hash of its values falls below ``fraction``, so
    the sample does not depend on how the rows are stored. Target rows equal to sampled ones have
    the same hash, so the target is filtered likewise before anything is shuffled. The sample is
    then semi-joined to it on all columns with null-safe equality.
    """
    rows = _comparable(source)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]), 11) * F.lit(2.0 ** -53)
    sample = rows.where(draw < fraction)
    # Distinct target rows: repeated copies collapse map-side, so a row copied many
    # times neither multiplies join output nor lands on one task whole.
    tgt = _comparable(target).where(draw < fraction).distinct()
    cond = [sample[c].eqNullSafe(tgt[c]) for c in tgt.columns]
    matched = sample.join(tgt, cond, "left_semi")
    n, matched = int(sample.count()), int(matched.count())
    k = n - matched
    low, high = exact_interval(k, n)
    rate = (k / n) if n else None
    return source.sparkSession.createDataFrame(
        [(n, k, rate, low, high)],
        "sampled_rows bigint, mismatched_rows bigint, mismatch_rate double, low double, high double")


REPLICA_DIFF_BY_KEY_SQL = """
WITH k AS (SELECT shopper_id FROM shopper UNION SELECT shopper_id FROM shopper_replica),
t AS (SELECT r.shopper_id, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE s IS NOT DISTINCT FROM r) AS n_eq
      FROM shopper_replica r LEFT JOIN shopper s ON s.shopper_id = r.shopper_id
      GROUP BY r.shopper_id)
SELECT k.shopper_id,
       CASE WHEN t.n IS NULL THEN 'missing'
            WHEN k.shopper_id NOT IN (SELECT shopper_id FROM shopper) THEN 'extra'
            WHEN t.n = 1 AND t.n_eq = 1 THEN 'same'
            WHEN t.n > 1 AND t.n_eq = t.n THEN 'duplicated'
            ELSE 'changed' END AS status,
       COALESCE(t.n, 0) AS replica_rows
FROM k LEFT JOIN t USING (shopper_id)
"""

CHUNK_CHECKSUMS_SQL = """
WITH s AS (SELECT *, CAST(floor((shopper_id - 1) / 10000) * 10000 + 1 AS BIGINT) AS chunk_start
           FROM shopper),
r AS (SELECT *, CAST(floor((shopper_id - 1) / 10000) * 10000 + 1 AS BIGINT) AS chunk_start
      FROM shopper_replica),
sc AS (SELECT chunk_start, COUNT(*) AS n FROM s GROUP BY 1),
rc AS (SELECT chunk_start, COUNT(*) AS n FROM r GROUP BY 1),
d AS (SELECT chunk_start FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM r) x
      UNION SELECT chunk_start FROM (SELECT * FROM r EXCEPT ALL SELECT * FROM s) y)
SELECT chunk_start, COALESCE(sc.n, 0) AS source_rows, COALESCE(rc.n, 0) AS target_rows,
       chunk_start IN (SELECT chunk_start FROM d) AS differs
FROM sc FULL OUTER JOIN rc USING (chunk_start)
"""

REPLICA_LAG_SQL = """
WITH m AS (SELECT (SELECT MAX(date_upd) FROM shopper) AS s, (SELECT MAX(date_upd) FROM shopper_replica) AS t)
SELECT 'shopper' AS table_name, s AS source_max_upd, t AS target_max_upd,
       (epoch_us(s) - epoch_us(t)) / 1e6 AS lag_seconds,
       (SELECT COUNT(*) FROM shopper x
          JOIN (SELECT shopper_id, MAX(date_upd) AS mu FROM shopper_replica GROUP BY 1) y USING (shopper_id)
         WHERE y.mu < x.date_upd) AS stale_keys
FROM m
"""

# Columns of the order table whose profile is stated in SQL below.
ORDER_COLUMNS = ["order_id", "reference", "shopper_id", "shop_id", "cart_id", "currency_iso",
                 "payment_module", "total_products", "total_shipping", "total_paid",
                 "conversion_rate", "valid", "current_state", "gift_message", "delivery_date",
                 "date_add", "date_upd"]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, COUNT(*) AS rows, "
    f"COUNT(*) - COUNT({c}) AS null_count, COUNT(DISTINCT {c}) AS distinct_count FROM shop_order"
    for i, c in enumerate(ORDER_COLUMNS))
