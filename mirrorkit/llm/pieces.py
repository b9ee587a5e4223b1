"""Encode texts with a SentencePiece model by a table of distinct marked words.

The models handled here have no piece that continues past a white-space marker, so a text's
ids are those of its words, each with the markers before it. A worker segments every distinct
marked word once, keeps its ids in a table and joins them back in the order of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import numbered

MARK = "▁"
# Distinct words that a worker keeps in mind. Frequent words come early; once the table is
# full, words seen first in a run of texts are dropped after it.
TABLE_WORDS = 150_000
# Characters of text encoded together.
RUN_CHARS = 1_000_000


class UnsuitableModel(ValueError):
    """Raised for a model whose pieces may cross a white-space marker, or that rewrites text."""


class WordTable:
    """Ids and surfaces of the distinct marked words seen so far."""

    def __init__(self, model: bytes, table_words: int = TABLE_WORDS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table_words = table_words
        self.ids: dict[str, bytes | None] = {}
        self.surfaces: dict[str, str] = {}
        self.mark_id = self.model.piece_to_id(MARK)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces) or self.model.normalize("a  Ａ") != f"{MARK}a{MARK}{MARK}Ａ":
            raise UnsuitableModel("pieces of this model do not end at white space")

    def _learn(self, new: list[str]) -> None:
        """Segment new words. Encoding puts one marker before a word, but none before an empty one."""
        found = [ids or [self.mark_id] for ids in self.model.encode(new, num_threads=1)]
        # The marker in front takes the place of the one that decoding drops.
        surfaces = self.model.decode([[self.mark_id, *ids] for ids in found], num_threads=1)
        self.ids.update(zip(new, (array("i", ids).tobytes() for ids in found), strict=True))
        self.surfaces.update(zip(new, surfaces, strict=True))

    def encode_all(self, texts: Sequence[str]) -> Iterator[tuple[bytes, str]]:
        """Each text's ids as little-endian 32-bit numbers, and the text decoded from them."""
        split = []
        for text in texts:
            if MARK in text or "  " in text or text[:1] == " " or text[-1:] == " ":
                marked = MARK + text.replace(" ", MARK)
                split.append([w[1:] for w in re.findall(f"{MARK}+[^{MARK}]*", marked)])
            else:
                split.append(text.split(" ") if text else [])
        new = list({word for words in split for word in words if word not in self.ids})
        self._learn(new)
        for words in split:
            yield b"".join([self.ids[w] for w in words]), "".join([self.surfaces[w] for w in words])[1:]
        if len(self.ids) > self.table_words:
            for word in new:
                del self.ids[word], self.surfaces[word]


def in_runs(texts: Iterable[str | None], most: int = RUN_CHARS) -> Iterator[list[str]]:
    """Texts in runs of about ``most`` characters, null as an empty text."""
    run, chars = [], 0
    for text in texts:
        run.append(text or "")
        chars += len(run[-1])
        if chars >= most:
            yield run
            run, chars = [], 0
    if run:
        yield run


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` for every input row: the ids of the whole text and their text.

    Ids equal those of the library's own encoding without begin and end marks. A null text
    is encoded as an empty one, which has no ids. Repeated rows are encoded each.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)

        def batch(keys: Sequence, ids: Sequence[bytes], texts: Sequence[str]) -> pa.RecordBatch:
            starts = [0, *accumulate(len(x) // 4 for x in ids)]
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), flat)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), lists, pa.array(texts, pa.string())],
                                              ["doc_id", "ids", "decoded"])

        for rows in batches:
            keys, at = rows.column(0).to_pylist(), 0
            for run in in_runs(text.as_py() for text in rows.column(1)):
                ids, decoded = zip(*table.encode_all(run), strict=True)
                yield batch(keys[at:at + len(run)], ids, decoded)
                at += len(run)

    rows = numbered(docs).select(F.col(f"doc.{id_col}").cast("long").alias("doc_id"), F.col(f"doc.{text_col}").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")
