"""Turn raw documents into packed training sequences.

STAGES run in order. Each takes what the one before kept, as a table read back from storage,
and returns its own result: toxic documents go, then copies, then near copies; secrets are
masked; what is left is packed into sequences.

Null and empty texts count as equal texts without words; one of them stays, unmasked. Rows that
repeat are copies of each other. Columns besides ``doc_id`` and ``text`` are carried along, and
``n_chars`` is counted again if there is one. An empty table gives an empty table at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.llm import exact_dedup, jobs, secret_scan, simhash, toxicity
from mirrorkit.llm.rows import lasting_numbered, stored

# Score from which a document counts as toxic.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    rows = lasting_numbered(docs)
    toxic = toxicity.score_toxicity(rows, labels).where(F.col("score") >= TOXIC).select("row_no")
    return rows.join(toxic, "row_no", "left_anti").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every text, white space aside."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group with SimHashes at most three bits apart."""
    return simhash.without_near_copies(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked and their length counted again."""
    masked = secret_scan.redact(docs, secret_scan.train_models(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
