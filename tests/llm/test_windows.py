"""Order-preserving packing: cuts against all ways to cut, and exact round trips of the tokens."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from mirrorkit.llm import windows

RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_cuts_cost_the_least_of_all_ways():
    rng = np.random.default_rng(3)
    capacity, free = 16, [1, 2, 4, 8, 16]
    for _ in range(200):
        places = [0, *np.cumsum(rng.integers(1, 12, int(rng.integers(1, 10)))).tolist()]
        penalties = [0.0, *rng.integers(0, 6, len(places) - 1).astype(float).tolist()]

        def cost(cuts):
            sizes = np.diff(cuts)
            if sizes.max() > capacity:
                return np.inf
            return (sum(0 if s in free else capacity - s for s in sizes)
                    + sum(penalties[places.index(c)] for c in cuts[1:]))

        ways = [[0, *middle, places[-1]] for k in range(len(places) - 1) for middle in combinations(places[1:-1], k)]
        assert cost(windows.choose_cuts(places, penalties, capacity, free)) == min(map(cost, ways))


def check_sequences(rows, texts, capacity):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        of_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length > 0
    for key, text in texts.items():
        parts, ids = sorted(of_doc[key]), [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for _, part, _ in parts for i in part] == ids and {n for *_, n in parts} == {len(ids)}
        assert [start for start, *_ in parts] == [0, *np.cumsum([len(part) for _, part, _ in parts])[:-1]]
    for parts in of_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_tokens_come_back_whole_and_in_order(spark, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_TOKENS", 900)
    texts = [None, "", " ", "One sentence. Another one!\nA third, with parts; and 漢字。好 😀", "x" * 4000, "no end " * 900,
             *(f"Row {i} says this. " * (i % 7) for i in range(60))]
    made = [(i, t, 1, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(made, "doc_id long, text string, start int, ids string").repartition(3)
    rows = windows.pack_in_order(docs, tokenizer_file(RANKS), 64, with_ids=True).collect()
    check_sequences(rows, dict(enumerate(texts)), 64)


def test_sentences_stay_whole_where_they_fit(spark):
    text = "This is a sentence of some ordinary words. " * 400
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    rows = windows.pack_in_order(docs, tokenizer_file(RANKS), 256, unpadded=[], with_ids=True).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert all(library.decode(r.ids).rstrip("!").endswith(". ") or library.decode(r.ids).endswith(".") for r in rows[:-1])


def test_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], schema)
    rows = windows.pack_in_order(twice, tokenizer_file(RANKS), 8).collect()
    assert sum(r.length for r in rows) == 3 + 3 + 2 and {r.doc_id for r in rows} == {1, None}
    assert windows.pack_in_order(spark.createDataFrame([], schema), tokenizer_file(RANKS), 8).count() == 0
