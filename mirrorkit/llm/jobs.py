"""The corpus jobs: each applies one operator to a whole table under ``source_dir``.

Every function takes the session and a folder that holds ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.llm import (exact_dedup, lattice, licenses, merkle, packing, pieces, repeats, secret_scan, sharding, simhash,
                           tokens, toxicity, whitening, windows)
from mirrorkit.llm.rows import stored

SHARDS = 24
SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1024
# Files of the folder that TOKENIZER_DIR names.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed(_documents(spark, source_dir))


def packed(docs: DataFrame) -> DataFrame:
    """Tokenize documents, cut those longer than a sequence and pack the pieces."""
    cut = tokens.token_pieces(docs, _tokenizer_file(BYTE_RANKS), SEQUENCE_TOKENS)
    return packing.pack(stored(cut, "token_pieces"), SEQUENCE_TOKENS)


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every text into pieces and back; digests stand for the ids and the text."""
    coded = pieces.encode_documents(_documents(spark, source_dir), _tokenizer_file(PIECE_MODEL))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document on one of 24 shards by its id alone."""
    placed = sharding.place_documents(_documents(spark, source_dir), sharding.regular_cluster(SHARDS))
    return placed.withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs in at most three bits."""
    return simhash.group_near_copies(_documents(spark, source_dir)).drop("row_no", "root")


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find license phrases and license texts in every document."""
    return licenses.scan_licenses(_documents(spark, source_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tell for every document which document of the same text stays."""
    return exact_dedup.find_copies(_documents(spark, source_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the secrets of known form in every document and list the places of all secrets."""
    docs = _documents(spark, source_dir)
    found = secret_scan.find_secrets(docs, secret_scan.train_models(docs))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [count("assign"), count("access"), count("hex")]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out of all learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scored = toxicity.score_toxicity(_documents(spark, source_dir), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group vectors of one label whose cosine is at least 0.98."""
    return lattice.group_near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every byte covered by a 400-byte string that starts anywhere else too.

    ``text`` is what remains, with a replacement character where a cut runs through a character.
    """
    cut = repeats.remove_repeats(_documents(spark, source_dir))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def pack_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut all documents, in their order, into sequences of at most 1024 tokens with little padding."""
    return windows.pack_in_order(_documents(spark, source_dir), _tokenizer_file(BYTE_RANKS), WINDOW_TOKENS)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash all documents into one root and check each row's witness against a changed copy.

    In the copy every other document, by the checksum of its id, has lost its line breaks; the
    witnesses of those that had any no longer lead to the root.
    """
    docs = _documents(spark, source_dir)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.translate("text", "\n", "")).otherwise(F.col("text"))
    docs = docs.withColumn("copied_leaf", merkle.leaf_hash(["doc_id", "source", "lang", "n_chars", text]))
    rows = merkle.build_manifest(docs, kept=["copied_leaf"]).withColumn("folded", merkle.folded("copied_leaf", "witness"))
    digests = [merkle.hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")]
    return rows.select("doc_id", *digests, merkle.witness_hash("witness").alias("proof_sha256"),
                       merkle.hex_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project all vectors on their four directions of greatest variance, scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
