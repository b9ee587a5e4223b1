"""Pack documents in their own order, cutting where it costs least.

The tokens of all documents of a partition stand in one row. Dynamic programming chooses where
to cut it into sequences, at the ends of documents or sentences, so that padding and the
penalties for cut documents add up to the least. Between two places the padding falls evenly with
the distance, so the best start of a window is the least of a sliding range, which a monotone queue
keeps at hand; lengths that need no padding are looked up besides. Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import numbered
from mirrorkit.llm.tokens import document_ids, encoding

# Tokens that are cut at once: the end of each such block may cost some padding.
BLOCK_TOKENS = 1 << 20
# What a cut inside a document costs, in tokens of padding: after a sentence, after a part of one, and elsewhere.
SENTENCE_CUT = 4.0
PART_CUT = 8.0
OTHER_CUT = 32.0
# Stretches without such a place may be cut this many times per sequence.
CUTS_PER_SEQUENCE = 8
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", '."', '!"', '?"', ".)", ".'", "\n")
PART_ENDS = (",", ";", ":", "，", "；", "：", "、", " -", " –", " —")


def sentence_tables(tokenizer: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """For each token: what a cut after it costs, and whether a sentence or a part of one may begin with it."""
    costs, begins = np.full(tokenizer.n_vocab, np.inf), np.zeros(tokenizer.n_vocab, bool)
    kinds = [(tuple(mark.encode() for mark in marks), cost) for marks, cost in ((SENTENCE_ENDS, SENTENCE_CUT), (PART_ENDS, PART_CUT))]
    for token in range(tokenizer.n_vocab):
        octets = tokenizer.decode_single_token_bytes(token)
        costs[token] = next((cost for marks, cost in kinds if octets.endswith(marks)), np.inf)
        begins[token] = octets[:1].isspace() or octets[:1] >= b"\x80"
    return costs, begins


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, costs: np.ndarray, begins: np.ndarray,
               stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """``places, penalties``: where the tokens ``ids`` may be cut and what it costs, from place 0 on.

    Neighbouring places lie at most ``stretch`` tokens apart.
    """
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[1:-1] = np.where(begins[ids[1:]], costs[ids[:-1]], np.inf)
    penalty[doc_ends] = 0.0
    penalty[0] = 0.0
    places = np.flatnonzero(penalty < np.inf)
    for at in np.flatnonzero(np.diff(places) > stretch):
        penalty[places[at] + stretch:places[at + 1]:stretch] = OTHER_CUT
    places = np.flatnonzero(penalty < np.inf)
    return places, penalty[places]


def choose_cuts(places: Sequence[int], penalties: Sequence[float], capacity: int, unpadded: Sequence[int]) -> list[int]:
    """The places at which windows begin or end, first and last included, at the least total cost.

    A window of at most ``capacity`` tokens costs what it lacks to ``capacity``, or nothing if its
    length is ``unpadded``; a cut costs its penalty. Neighbouring places lie at most ``capacity`` apart.
    """
    cost, came = [0.0], [0]
    index = {places[0]: 0}
    # Starts in reach whose cost plus place rises: an earlier, dearer one is never the best again.
    queue = deque([(places[0], float(places[0]), 0)])
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][0] < place - capacity:
            queue.popleft()
        _, level, start = queue[0]
        best = level + capacity - place
        for length in unpadded:
            i = index.get(place - length)
            if i is not None and cost[i] < best:
                best, start = cost[i], i
        best += penalties[j]
        cost.append(best)
        came.append(start)
        index[place] = j
        level = best + place
        while queue and queue[-1][1] >= level:
            queue.pop()
        queue.append((place, level, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def pack_in_order(docs: DataFrame, ranks_path: str, capacity: int, unpadded: Sequence[int] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: documents cut into sequences.

    A document is its text's tokens and one end token, ``doc_tokens`` in all; a null or empty text is
    the end token alone. Sequences hold at most ``capacity`` tokens and keep the order of the rows.
    ``unpadded`` are lengths that need no padding, powers of two unless given. Texts of any length are
    cut as often as needed; repeated rows give pieces each. ``with_ids`` adds the ids themselves.
    Sequence numbers depend on how the input is split, so write the result before reading it twice.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    free = [1 << k for k in range(capacity.bit_length())] if unpadded is None else sorted(set(unpadded))
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)

    def cut(keys: list, texts: list[np.ndarray], first: int, tables: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
        ids, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        doc_ends = np.cumsum(sizes)
        places, penalties = cut_places(ids, doc_ends, *tables, max(1, capacity // CUTS_PER_SEQUENCE))
        cuts = np.array(choose_cuts(places.tolist(), penalties.tolist(), capacity, free))
        begins = doc_ends - sizes
        edges = np.union1d(cuts, begins)
        edges, ends = edges[edges < len(ids)], edges[1:]
        ends = np.append(ends, len(ids))[:len(edges)]
        doc, window = np.searchsorted(begins, edges, "right") - 1, np.searchsorted(cuts, edges, "right") - 1
        parts = [ids[a:b] for a, b in zip(edges.tolist(), ends.tolist(), strict=True)]
        out = pd.DataFrame({
            "doc_id": pd.array([keys[d] for d in doc], "Int64"), "start": edges - begins[doc], "length": ends - edges,
            "ids_crc32": [zlib.crc32(part.tobytes()) for part in parts], "doc_tokens": sizes[doc],
            "sequence_id": first + window, "offset": edges - cuts[window]})
        return out.assign(ids=[part.astype("i4") for part in parts]) if with_ids else out

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(ranks.value)
        tables = sentence_tables(tokenizer)
        first = TaskContext.get().partitionId() << 33
        keys, texts, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                keys.append(None if pd.isna(key) else int(key))
                texts.append(document_ids(tokenizer, text))
                held += len(texts[-1])
                if held >= BLOCK_TOKENS:
                    out = cut(keys, texts, first, tables)
                    yield out
                    first, keys, texts, held = int(out["sequence_id"].iat[-1]) + 1, [], [], 0
        if keys:
            yield cut(keys, texts, first, tables)

    rows = numbered(docs).select(F.col(f"doc.{id_col}").cast("long").alias("doc_id"), F.col(f"doc.{text_col}").alias("text"))
    return rows.mapInPandas(pack, schema)
