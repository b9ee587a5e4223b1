"""Byte-level BPE tokens of whole documents, cut into pieces for fixed-length sequences."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import numbered

# How the vocabulary's own tokenizer cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
END_ID = 0


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id per line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def document_ids(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """A text's ids and the end id; the special token's text is that token."""
    special = {SPECIAL} if text and SPECIAL in text else set()
    ids = tokenizer.encode_to_numpy(text or "", allowed_special=special, disallowed_special=())
    return np.append(ids, END_ID).astype("<u4")


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's tokens in pieces.

    A document is its text's tokens and one end token; a null text is empty. Documents longer
    than ``capacity`` are cut into pieces of that length, of which the first may be shorter.
    ``ids_crc32`` is the checksum of the ids as 32-bit little-endian numbers. ``with_ids``
    adds the ids themselves. Repeated rows give pieces each.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(ranks.value)
        for batch in batches:
            out = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = document_ids(tokenizer, text)
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (low, high) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    part = ids[low:high]
                    row = (key, piece, low, high - low, zlib.crc32(part.tobytes()))
                    out.append((*row, part.astype("i4")) if with_ids else row)
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    rows = numbered(docs).select(F.col(f"doc.{id_col}").cast("long").alias("doc_id"),
                                 F.col(f"doc.{text_col}").alias("text"))
    return rows.mapInPandas(pieces, schema)
