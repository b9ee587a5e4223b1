"""Near-duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into so few segments that, of two fingerprints within the allowed
distance, one segment differs by at most one bit. Each segment is indexed once as it is and
once with each of its bits deleted. Fingerprints whose segments agree, or agree but for the
deleted bit, meet in an equality join and are then compared in full. Equal fingerprints are
merged first, so copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.links import components
from mirrorkit.llm.rows import lasting_numbered, numbered, stored

BITS = 64
SEED = 42
# Shingles whose bits are counted at once.
BLOCK = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``row_no, id, fp`` for every input row."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return numbered(docs).select("row_no", F.col(f"doc.{id_col}").alias("id"),
                                 of_texts(F.col(f"doc.{text_col}")).alias("fp"))


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: pairs of the distinct fingerprints ``fp`` that differ in 1 to ``max_distance`` bits."""
    segments = max_distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    whole, parts = [], []
    for k, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        mask = ((1 << (high - low)) - 1) << low
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        whole.append(F.struct(F.lit(k).alias("cut"), F.col("fp").bitwiseAND(F.lit(signed)).alias("rest")))
        for bit in range(low, high):
            one = 1 << bit
            kept = mask & ~one
            kept = kept - (1 << BITS) if kept >> (BITS - 1) else kept
            parts.append(F.struct(F.lit(BITS + bit).alias("cut"), F.col("fp").bitwiseAND(F.lit(kept)).alias("rest")))
    keys = prints.select("fp", F.explode(F.array(*whole, *parts)).alias("key")).select("fp", "key.*")
    # With its bit deleted, a segment matches those that have the other bit there.
    bit_set = F.when(F.col("cut") >= BITS, F.getbit("fp", F.col("cut") - BITS) == 1)
    left = keys.where(F.coalesce(~bit_set, F.lit(True))).select(F.col("fp").alias("a"), "cut", "rest")
    right = keys.where(F.coalesce(bit_set, F.lit(True))).select(F.col("fp").alias("b"), "cut", "rest")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # A fingerprint has dozens of keys, which Spark's size estimate leaves out: never broadcast them.
    met = left.join(right.hint("merge"), ["cut", "rest"]).where(near & ((F.col("cut") >= BITS) | (F.col("a") < F.col("b"))))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``row_no, doc_id, fingerprint, component_id, root`` for every input row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable by links. A-Z count as a-z, words end at ASCII
    white space, and texts shorter than a shingle are one shingle. Null and empty texts have
    fingerprint 0 and link like any other. Null ids are grouped but never name a group;
    ``root`` tells groups apart in any case.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("id").alias("least"))
    roots = components(near_pairs(prints.select("fp"), max_distance), "a", "b")
    # These tables have up to a row per text, too many for the memory of Spark's driver.
    rooted = prints.join(roots.hint("merge"), prints["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names.hint("merge"), "root").select("fp", "component_id", "root")
    return rows.join(named.hint("merge"), "fp").select(
        "row_no", F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "root")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents with one of each group left, the one with the smallest id, and all their columns."""
    rows = lasting_numbered(docs)
    groups = stored(group_near_copies(rows, id_col, text_col, shingle_words, max_distance), "near_copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no"))
    keep = groups.groupBy("root").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(keep.hint("merge"), "root").where("row_no != first.row_no").select("row_no")
    return rows.join(copies, "row_no", "left_anti").select("doc.*")
