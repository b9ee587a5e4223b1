"""Global row ranks without a single-partition sort, and what is built on them.

``rank_rows`` gives every row its 1-based rank in ascending key order:

1. Split points taken from a small sample of whole keys cut the table into buckets of
   roughly ``rows_per_bucket`` rows. Keys may be of any sortable type and number of columns.
2. Each bucket is counted (partial aggregation, one small shuffle), and a running sum
   over the bucket counts gives each bucket's offset. The offsets table has one row per
   bucket, so its size is bounded by ``rows / rows_per_bucket`` and it is broadcast.
3. Rows are shuffled by bucket and numbered within it; rank = offset + row number.

Bucket membership is a deterministic function of the row, so every evaluation of the
plan gives the same ranks, whatever the sample was. Equal keys are ordered by a hash of the
whole row, which is part of the split points too: a key value that holds many buckets' worth
of different rows is split like any other. Only rows equal in every column stay together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"
BUCKET = "_bucket"

# Rows per ranking bucket: one task sorts one bucket.
DEFAULT_ROWS_PER_BUCKET = 250_000
# Keys sampled per bucket to place the split points.
SAMPLED_PER_BUCKET = 32
SAMPLE_SEED = 5
# Pages whose end lies within this many rows are served by a top-k plan.
TOP_K_PAGE_LIMIT = 100_000


@dataclass
class Buckets:
    """Where one bucket ends and the next begins: rows with a whole key in column ``split``."""

    splits: DataFrame
    count: int

    @classmethod
    def stored(cls, splits: DataFrame) -> "Buckets":
        """Buckets whose split points were written to a table."""
        return cls(splits, splits.count() + 1)


def _as_list(order_by) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def _tiebreak(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def _whole_key(df: DataFrame, order_by) -> F.Column:
    """The key columns and the row hash as one value that sorts like the rows, nulls first."""
    keys = [F.col(k).alias(f"k{i}") for i, k in enumerate(_as_list(order_by))]
    return F.struct(*keys, _tiebreak(df).alias("tie"))


def plan_buckets(df: DataFrame, order_by, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 rows: int | None = None) -> Buckets:
    """Buckets of about ``rows_per_bucket`` rows in key order.

    The sample holds ``SAMPLED_PER_BUCKET`` keys per bucket, one key for about 8,000 rows by
    default; one split point per bucket reaches the driver.
    """
    n = df.count() if rows is None else rows
    count = max(1, math.ceil(n / max(1, rows_per_bucket)))
    keys = df.select(_whole_key(df, order_by).alias("split"))
    if count == 1:
        return Buckets(df.sparkSession.createDataFrame([], keys.schema), 1)
    sample = keys.sample(min(1.0, SAMPLED_PER_BUCKET * count / n), SAMPLE_SEED)
    place = F.ntile(count).over(Window.orderBy("split"))
    # The sample is drawn once: the split points are kept as values from here on.
    splits = (sample.select("split", place.alias("part")).groupBy("part").agg(F.min("split").alias("split"))
              .where(F.col("part") > 1).select("split").collect())
    return Buckets(df.sparkSession.createDataFrame(splits, keys.schema), len(splits) + 1)


def with_bucket(df: DataFrame, order_by, buckets: Buckets) -> DataFrame:
    """Add the ranking bucket of each row: the number of split points at or below its key."""
    if buckets.count == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    splits = buckets.splits.agg(F.sort_array(F.collect_list("split"))).scalar()
    # A binary search: try the largest step first and keep every step that stays at or below.
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range((buckets.count - 1).bit_length()))])

    def step(found: F.Column, size: F.Column) -> F.Column:
        reached = found["at"] + size
        below = F.get(F.col("_splits"), reached - 1) <= found["key"]
        return F.struct(F.when(below, reached).otherwise(found["at"]).alias("at"), found["key"].alias("key"))

    start = F.struct(F.lit(0).alias("at"), _whole_key(df, order_by).alias("key"))
    bucket = F.aggregate(steps, start, step, lambda found: found["at"].cast("long"))
    return df.withColumn("_splits", splits).withColumn(BUCKET, bucket).drop("_splits")


def bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Rows per bucket and the number of rows in all earlier buckets."""
    counts = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("bucket_rows"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        BUCKET,
        "bucket_rows",
        F.coalesce(F.sum("bucket_rows").over(before), F.lit(0)).cast("long").alias("offset"),
    )


def rank_rows(df: DataFrame, order_by,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with a 1-based ``_rank`` in ascending ``order_by`` order (nulls first)."""
    keys = _as_list(order_by)
    bucketed = with_bucket(df, keys, plan_buckets(df, keys, rows_per_bucket))
    return rank_within_buckets(bucketed, keys, bucket_offsets(bucketed), df.columns)


def rank_within_buckets(bucketed: DataFrame, order_by, offsets: DataFrame,
                        columns: list[str]) -> DataFrame:
    """Rank rows that already carry their bucket; ``columns`` are the rows' own columns.

    The offsets table (one row per bucket) is broadcast; rows are shuffled by bucket
    and numbered within it.
    """
    keys = _as_list(order_by)
    tie = F.xxhash64(*[F.col(c) for c in columns])
    within = Window.partitionBy(BUCKET).orderBy(*[F.col(k).asc_nulls_first() for k in keys], tie)
    ranked = bucketed.join(F.broadcast(offsets.select(BUCKET, "offset")), BUCKET)
    return ranked.withColumn(RANK, F.col("offset") + F.row_number().over(within)).drop(
        BUCKET, "offset"
    )


def scan_chunked(df: DataFrame, order_by, chunk_rows: int = 100_000,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """All rows with ``chunk_id = (rank - 1) div chunk_rows`` in ascending key order."""
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    ranked = rank_rows(df, order_by, rows_per_bucket)
    return ranked.withColumn(
        "chunk_id", F.floor((F.col(RANK) - 1) / F.lit(chunk_rows)).cast("long")
    ).drop(RANK)


def chunk_boundaries(df: DataFrame, order_by, chunk_rows: int = 100_000,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per chunk: ``chunk_id, first_key, last_key, rows``."""
    key = _as_list(order_by)[0]
    chunked = scan_chunked(df.select(*_as_list(order_by)), order_by, chunk_rows, rows_per_bucket)
    return chunked.groupBy("chunk_id").agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.count(F.lit(1)).alias("rows"),
    )


def scan_page(df: DataFrame, order_by, offset: int, limit: int, where=None,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows ranked ``offset + 1`` to ``offset + limit`` in ascending ``order_by`` order.

    Shallow pages use Spark's top-k plan, which holds ``offset + limit`` rows per task.
    Deeper pages rank the whole table instead and keep the page by rank, so no task
    holds more than one bucket.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    keys = _as_list(order_by)
    if where is not None:
        df = df.where(where)
    if offset + limit <= TOP_K_PAGE_LIMIT:
        ordered = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], _tiebreak(df))
        return ordered.offset(offset).limit(limit)
    ranked = rank_rows(df, keys, rows_per_bucket)
    return ranked.where((F.col(RANK) > offset) & (F.col(RANK) <= offset + limit)).drop(RANK)
