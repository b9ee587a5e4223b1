"""Building blocks that the corpus operators share: stored steps, row numbers and ranks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import fresh_folder

# Rows that one task sorts when rows are ranked.
ROWS_PER_BUCKET = 50_000
# Parts of a join that one key may fill at most.
JOIN_PARTS = 1_000


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    The result has no lineage: a lost executor costs a read, not a recomputation, and
    values that depend on the order of rows stay as they were written.
    """
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``row_no, doc``: every input row as a struct, with a number of its own.

    Numbers come from the row's place in its partition, so repeated rows stay apart. How files
    are split depends on the cores at hand, so a second read may number rows differently: what
    meets rows again by number takes them from ``lasting_numbered``. Numbered rows keep their numbers.
    """
    if docs.columns == ["row_no", "doc"]:
        return docs
    return docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("doc"))


def lasting_numbered(docs: DataFrame) -> DataFrame:
    """``row_no, doc`` as in ``numbered``, with the same numbers on every read.

    A file's rows are numbered on from a hash of its path. Should two rows get one number, because
    the numbers of two files overlap or a join or an explode has repeated rows, the rows are written
    once with other numbers. So are rows that come from elsewhere than files.
    """
    if docs.columns == ["row_no", "doc"]:
        return docs
    # Half the range of a long leaves room to count on from any hash.
    start = F.shiftright(F.xxhash64("_metadata.file_path"), 1)
    try:
        rows = docs.select((start + F.col("_metadata.row_index")).alias("row_no"), F.struct("*").alias("doc"))
    except AnalysisException:
        return stored(numbered(docs), "numbered_rows")
    # One bit per number: a stretch of numbers is unique if it has as many bits as rows.
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("row_no")))
    stretches = rows.groupBy(F.bitmap_bucket_number("row_no")).agg(F.count("*").alias("rows"), bits.alias("numbers"))
    if stretches.where("rows > numbers").isEmpty():
        return rows
    return stored(numbered(docs), "numbered_rows")


def rank_within(rows: DataFrame, group: str, order: Sequence[str], name: str,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add column ``name``: a gapless rank from 0 within each value of ``group``.

    Rows are dealt into hash buckets of about ``rows_per_bucket`` rows, ranked inside
    their bucket and shifted by the rows of the buckets before it, so a group that holds
    most rows still spreads over many tasks. The rank is the same on every run; it does
    not follow the order of ``order``, which only tells rows apart.
    """
    buckets = max(1, math.ceil(rows.count() / rows_per_bucket))
    dealt = rows.withColumn("bucket_", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(group, "bucket_").agg(F.count("*").alias("rows_"))
    before = Window.partitionBy(group).orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(F.col(group).alias("group_"), F.col("bucket_").alias("of_"),
                          F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("shift_"))
    inside = Window.partitionBy(group, "bucket_").orderBy(*order)
    ranked = dealt.withColumn("rank_", F.row_number().over(inside) - 1)
    joined = ranked.join(shifts, ranked[group].eqNullSafe(shifts["group_"])
                         & (ranked["bucket_"] == shifts["of_"]))
    return joined.withColumn(name, (F.col("rank_") + F.col("shift_")).cast("long")).select(*rows.columns, name)


def spread_join(rows: DataFrame, keys: DataFrame, key: str, total: int) -> DataFrame:
    """``rows.join(keys, key)`` without ``n``, which tells how many of the ``total`` rows a key has.

    Rows of a key with more than a thousandth of them all are dealt into parts, each of which meets
    its own copy of the key. There are fewer than a thousand such keys, so they are broadcast.
    """
    most = total // JOIN_PARTS + 1
    parts = F.ceil(F.col("n") / most).cast("int")
    frequent = F.broadcast(keys.where(F.col("n") > most).select(key, parts.alias("parts_")).distinct())
    dealt = rows.join(frequent, key, "left").withColumn(
        "part_", F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts_", F.lit(1))).cast("int")).drop("parts_")
    copies = keys.withColumn("part_", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copies, [key, "part_"]).drop("part_")
