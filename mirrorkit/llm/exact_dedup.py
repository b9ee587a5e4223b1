"""Exact deduplication by a stream that remembers every text it has seen.

Documents arrive as a stream of digests. Keyed state, kept on disk and never expired, holds
for each digest how many documents had it and the best of them: its length, its id and the
number of its row, which locates the content. State is aggregated before the shuffle, so a
text that makes up a third of the corpus costs one row per task. Digests seen more than
once are then checked against the full texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.llm.rows import lasting_numbered, numbered, stored
from mirrorkit.session import fresh_folder

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Values that digests are reduced to when texts without a hit are left out.
MARKS = 1 << 20
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_space(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _best() -> Column:
    """Orders documents of equal text: most code points, then smallest id, then first row."""
    return F.struct("n_points", F.bitwise_not("id").alias("not_id"), F.bitwise_not("row_no").alias("not_row"))


def _seen(spark: SparkSession, arrivals: DataFrame, folder: str, files_per_batch: int) -> DataFrame:
    """``digest, best, copies`` of every digest in the stream of files under ``folder``."""
    session = spark.newSession()  # settings of the stream alone
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small stores would each reserve disk that they never use.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    out = fresh_folder(spark, "seen_texts")
    state = (session.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(folder).groupBy("digest")
             .agg(F.max(_best()).alias("best"), F.count("*").alias("copies")))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    query = (state.writeStream.outputMode("update").foreachBatch(keep).trigger(availableNow=True)
             .option("checkpointLocation", fresh_folder(spark, "seen_texts_state")).start())
    query.awaitTermination()
    schema = "digest string, best struct<n_points:int,not_id:bigint,not_row:bigint>, copies bigint, batch int"
    changes = spark.read.schema(schema).parquet(out) if query.lastProgress else spark.createDataFrame([], schema)
    last = changes.groupBy("digest").agg(F.max(F.struct("batch", "copies", "best")).alias("last"))
    return last.select("digest", "last.copies", "last.best")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                files_per_batch: int = 1000,
                digest_of: Callable[[Column], Column] = lambda sha: sha) -> DataFrame:
    """One row per input row: row_no, id, keep_row, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after white space is removed; null is an empty text.
    Of equal texts the row with most code points stays, then the smallest id, then the first
    row, so repeated rows leave one. A null id loses ties. ``digest_of`` shortens the SHA-256
    that keys the state; texts that share a digest but differ are told apart in any case.
    """
    spark = docs.sparkSession
    rows = numbered(docs).select("row_no", F.col(f"doc.{id_col}").cast("long").alias("id"),
                                 F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).alias("text"))
    content = without_space(F.col("text"))
    sha = F.sha2(content, 256)
    folder = fresh_folder(spark, "text_digests")
    digests = rows.select("row_no", "id", F.length("text").alias("n_points"), sha.alias("sha"))
    digests = digests.withColumn("digest", digest_of(F.col("sha")))
    digests.write.parquet(folder)
    arrivals = spark.read.schema(digests.schema).parquet(folder)

    hits = stored(_seen(spark, arrivals, folder, files_per_batch).where("copies > 1"), "text_hits")
    # Every text of a digest is the same exactly if the least is the greatest.
    texts = rows.select(content.alias("content"))
    texts = texts.withColumn("digest", digest_of(F.sha2("content", 256)))
    # Most texts have no hit and are left out before the shuffle, by a table of at most MARKS rows.
    mark = F.pmod(F.xxhash64("digest"), F.lit(MARKS))
    marks = F.broadcast(hits.select(mark.alias("mark")).distinct())
    likely = texts.withColumn("mark", mark).join(marks, "mark", "left_semi").drop("mark")
    checked = likely.join(hits, "digest", "left_semi").groupBy("digest").agg(
        F.min("content").alias("least"), F.max("content").alias("greatest"))
    mixed = stored(checked.where("least != greatest").select("digest"), "shared_digests")
    groups = hits.join(mixed, "digest", "left_anti").select("digest", F.lit(None).cast("string").alias("sha_"), "best", "copies")
    keyed = arrivals.select("*", F.lit(None).cast("string").alias("sha_"))
    if not mixed.isEmpty():
        apart = arrivals.join(mixed, "digest", "left_semi")
        groups = groups.unionByName(apart.groupBy("digest", F.col("sha").alias("sha_")).agg(
            F.max(_best()).alias("best"), F.count("*").alias("copies")))
        keyed = arrivals.join(mixed.withColumn("shared", F.lit(True)), "digest", "left").withColumn(
            "sha_", F.when(F.col("shared"), F.col("sha"))).drop("shared")
    groups = groups.select(F.concat_ws("/", "digest", "sha_").alias("key"), "best", "copies")
    joined = keyed.withColumn("key", F.concat_ws("/", "digest", "sha_")).join(groups, "key", "left")
    keep_row = F.coalesce(F.bitwise_not("best.not_row"), F.col("row_no"))
    return joined.select(
        "row_no", "id", keep_row.alias("keep_row"),
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.bitwise_not("best.not_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (keep_row == F.col("row_no")).alias("kept"), F.col("sha").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: one row of every distinct text."""
    rows = lasting_numbered(docs)
    copies = find_copies(rows, id_col, text_col).where("not kept").select("row_no")
    return rows.join(copies, "row_no", "left_anti").select("doc.*")
