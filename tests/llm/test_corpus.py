"""Corpus operators against brute force, round trips and held-out accuracy, on small rows.

All texts, secrets and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mirrorkit.llm import (exact_dedup, lattice, licenses, packing, pieces, repeats, rows, secret_scan, sharding,
                           simhash, tokens, toxicity)

SCHEMA = "doc_id long, text string, fingerprint string, row_no int, digest string"
BASE = " ".join(f"word{i % 37} and{i} more" for i in range(60))
TEXTS = [None, "", " ", BASE, BASE, BASE + " ", BASE.replace("and7 ", "other "), "a  b\n c", "Ünï cödé 漢字 😀",
         "short", "x" * 5000, "cc by and CC  BY, all rights reserved", "the GNU General-Public License"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, an id and rows that repeat, and columns named like results."""
    made = [(i, t, "f", 1, "d") for i, t in enumerate(TEXTS)]
    return rows.stored(spark.createDataFrame([*made, made[3], (None, "short", None, None, None)], SCHEMA), "test_docs")


@pytest.fixture(scope="module")
def none(spark):
    return rows.stored(spark.createDataFrame([], SCHEMA), "test_none")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_empty_tables_give_empty_results(spark, none):
    cluster = sharding.regular_cluster(3)
    assert sharding.place_documents(none, cluster).count() == 0
    assert exact_dedup.find_copies(none).count() == 0
    assert simhash.group_near_copies(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert secret_scan.find_secrets(none, secret_scan.train_models(none)).count() == 0
    assert packing.pack(rows.stored(tokens.token_pieces(none, tokenizer_file("byte_bpe_50k.tiktoken"), 16), "p"), 16).count() == 0
    assert pieces.encode_documents(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert lattice.group_near_vectors(vectors).count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, docs):
    cluster = sharding.regular_cluster(24)
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('é', id % 5) as text")
    for table in (docs, many):
        by_shard = defaultdict(list)
        for r in sharding.place_documents(table, cluster).collect():
            assert r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24
            by_shard[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
        assert sum(map(len, by_shard.values())) == table.count()
    sizes = [len(s) for s in by_shard.values()]
    assert len(sizes) == 24 and max(sizes) < 2 * min(sizes)


@pytest.mark.parametrize("digits", [64, 1])
def test_copies_are_told_apart_even_if_digests_collide(docs, digits):
    got = exact_dedup.find_copies(docs, digest_of=lambda sha: sha.substr(1, digits)).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        text = r.text or ""
        content = re.sub(r"[\x20\x09-\x0D]", "", text)
        groups[hashlib.sha256(content.encode()).hexdigest()].append((-len(text), r.doc_id is None, r.doc_id or 0))
    assert len(got) == docs.count()
    for r in got:
        best = min(groups[r.text_sha256])
        assert (r.keep_id, r.group_size) == (None if best[1] else best[2], len(groups[r.text_sha256]))
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.without_copies(docs).columns == docs.columns
    assert exact_dedup.without_copies(docs).count() == len(groups)


def test_near_copies_match_all_pairs(spark, docs):
    extra = [(100 + i, BASE.replace(f"and{i} ", "new "), None, None, None) for i in range(12)]
    table = rows.stored(docs.union(spark.createDataFrame(extra, SCHEMA)), "near")
    got = simhash.group_near_copies(table).collect()
    prints = sorted({int(r.fingerprint, 16) for r in got})
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (a ^ b).bit_count() <= 3)
    least = defaultdict(list)
    for r in got:
        least[root[int(r.fingerprint, 16)]].append(r.doc_id)
    for r in got:
        ids = [i for i in least[root[int(r.fingerprint, 16)]] if i is not None]
        assert r.component_id == min(ids, default=None)
    assert simhash.without_near_copies(table).count() == len(least)
    assert {r.fingerprint for r in got if r.doc_id in (0, 1, 2)} == {"0" * 16}


@pytest.mark.parametrize("clean", [exact_dedup.without_copies, simhash.without_near_copies, repeats.remove_repeats])
def test_rows_are_met_again_when_files_are_split_otherwise(spark, clean):
    texts = [" ".join(hashlib.sha256(b"%d %d" % (i, k)).hexdigest() for k in range(8 + i)) for i in range(20)]
    table = rows.stored(spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string").repartition(8), "split")
    begun = clean(table)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        got = begun.collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    if clean is repeats.remove_repeats:
        assert [bytes(r.kept) for r in got] == [b""] * 40
    else:
        assert sorted(r.text for r in got) == sorted(texts)


def test_row_numbers_are_unique_for_files_repeated_rows_and_local_rows(spark, docs):
    twice = docs.crossJoin(spark.range(2))
    for table in (docs, twice, spark.range(5).toDF("doc_id")):
        found = rows.lasting_numbered(table)
        assert found.select("row_no").distinct().count() == found.count() == table.count()


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_pairs_of_fingerprints(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(-2 ** 63, 2 ** 63, 6).tolist()
    prints = set(base)
    for b in base:
        for n in range(1, 9):
            flips = sum(1 << int(k) for k in rng.choice(64, n, replace=False))
            value = (b & (2 ** 64 - 1)) ^ flips
            prints.add(value - 2 ** 64 if value >> 63 else value)
    got = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), distance).collect()}
    assert got == {(a, b) for a in prints for b in prints
                   if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance}


def test_near_pairs_are_not_broadcast(spark, capsys):
    # Each fingerprint has dozens of keys, so even a small table of them outgrows the driver's memory.
    simhash.near_pairs(spark.range(100).selectExpr("xxhash64(id) AS fp"), 3).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_license_phrases_and_changed_templates(spark, docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[11].n_words, got[11].n_base, got[11].first_word, got[11].last_word) == (8, 3, 0, 5)
    assert got[11].base_labels == "cc-by,reserved" and got[12].base_labels == "gpl"
    assert (got[0].n_words, got[0].n_base, got[0].labels, got[0].score) == (0, 0, "", 0.0)
    assert licenses.scan_licenses(docs).count() == docs.count()
    words = licenses.TEMPLATES["mit"].upper().split()
    changed = "Notice: " + ", ".join([*words[:8], "truly", *words[8:]]) + "."
    found = licenses.scan_licenses(spark.createDataFrame([(1, changed), (2, "permission is hereby refused")], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "mit", 2: ""}


def test_license_words_count_once_and_in_order(spark):
    words = licenses.TEMPLATES["mpl"].split()
    texts = ["this sale is subject to the terms of the laws of the parliament of the land",
             " ".join(" ".join(words[i:i + 2]) for i in range(len(words) - 2, -1, -1)), " ".join(words)]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.labels, r.score) for r in found.collect()} == {0: ("", 0.0), 1: ("", 0.0), 2: ("mpl", 1.0)}


def test_later_paragraphs_of_licenses_are_found_alone(spark):
    made = [(label, text) for label, texts in licenses.LATER_PARTS.items() for text in texts]
    found = licenses.scan_licenses(spark.createDataFrame(made, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.labels) for r in found) == sorted((label, label) for label, _ in made)


@pytest.mark.parametrize("large", [10 ** 9, 0])
def test_repeated_bytes_match_all_windows(spark, docs, monkeypatch, large):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", large)
    length = 80
    seen = defaultdict(int)
    texts = [(r.text or "").encode() for r in docs.collect()]
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] += 1
    want = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((len(t), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    got = [(r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()]
    assert sorted(got) == sorted(want)


def test_short_text_is_found_inside_a_very_long_one(spark):
    rng = np.random.default_rng(7)
    long = bytes(rng.integers(97, 123, 9_000_000, dtype=np.uint8)).decode()
    short, letters = long[5_000_123:5_000_523], "x" * 10_000_000
    table = spark.createDataFrame([(1, long), (2, short), (3, letters), (4, "y" * 401), (5, "z" * 400)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(rows.stored(table, "long_texts")).collect()}
    assert [tuple(s) for s in got[1].spans] == [(5_000_123, 5_000_523)] and len(got[1].kept) == len(long) - 400
    assert [bytes(got[i].kept) for i in (2, 3, 4, 5)] == [b"", b"", b"", b"z" * 400]


def test_runs_cover_every_window_once():
    rng = np.random.default_rng(3)
    for text in (b"ab" * 9_000, bytes(rng.integers(97, 100, 5_000, dtype=np.uint8)), b"q" * 100, b"q" * 99):
        for gram in (64, 90, 100):
            runs = list(repeats.anchor_runs(text, 100, gram))
            assert [i for _, a, b, _ in runs for i in range(a, b + 1)] == list(range(len(text) - 99))
            assert max((b - a for _, a, b, _ in runs), default=0) < repeats.STRETCH_WINDOWS


def test_equal_windows_by_comparison():
    rng = np.random.default_rng(1)
    for _ in range(60):
        length, letters = int(rng.integers(8, 30)), int(rng.integers(1, 5))
        text = b"".join(bytes(rng.integers(97, 97 + letters, int(rng.integers(1, 90))).tolist()) + b"\xff" for _ in range(5))
        numbers = repeats.equal_windows(np.frombuffer(text, np.uint8), length)
        inside = [i for i in range(len(text) - length + 1) if 255 not in text[i:i + length]]
        assert len({text[i:i + length] for i in inside}) == len({numbers[i] for i in inside}) == len(
            {(numbers[i], text[i:i + length]) for i in inside})


def test_pieces_equal_the_library_and_decode(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.encode_documents(docs, model).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == docs.count()
    assert all(r.ids == library.encode(texts[r.doc_id]) and r.decoded == library.decode(r.ids) for r in got)
    small = pieces.WordTable(open(model, "rb").read(), table_words=3)
    odd = ["▁", " a", "a ", "a▁b  c", "  ", "<s> </s>", BASE]
    for _ in range(2):
        assert [np.frombuffer(ids, "<i4").tolist() for ids, _ in small.encode_all(odd)] == library.encode(odd)


def test_packing_places_every_token_once(docs):
    ranks, capacity = tokenizer_file("byte_bpe_50k.tiktoken"), 64
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    cut = rows.stored(tokens.token_pieces(docs, ranks, capacity, with_ids=True), "test_pieces")
    packed = packing.pack(cut, capacity).collect()
    assert len(packed) == cut.count()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        of_doc[r.doc_id].append((r.piece, r.start, r.ids))
        of_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length <= capacity
    for key, text in enumerate(TEXTS):
        if key != 3:  # that row is there twice
            ids = [i for _, _, part in sorted(of_doc[key]) for i in part]
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in of_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(of_sequence) <= -(-sum(r.length for r in packed) // capacity) + 1
    whole = packing.sequences(packing.pack(cut, capacity)).collect()
    assert sum(len(s.ids) for s in whole) == sum(r.length for r in packed)


def test_special_token_text_counts_as_the_token():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    own = tokens.encoding(open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb").read())
    for text in ("x<|endoftext|> y", "a \n b", "it's 's"):
        assert tokens.document_ids(own, text).tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_secrets_of_known_form_and_random_words(spark):
    random = "q7Xz2LmP9vRt4YwB8nKd"
    texts = [f'API_KEY = "{random}" and token=short', "AKIA" + "Q7" * 8, "é" + "0a1b" * 5, f"see {random} here",
             "an internationalization_of_names", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordinary = spark.createDataFrame([(i, f"considerations misunderstandings {'0a1b2c3d' * 2}{i}") for i in range(50)],
                                     "doc_id long, text string")
    ratios = secret_scan.train_models(ordinary)
    got = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.spans] for r in secret_scan.find_secrets(table, ratios).collect()}
    assert got == {0: [("assign", 0, 31)], 1: [("access", 0, 20)], 2: [("hex", 1, 21)], 3: [("random", 4, 24)],
                   4: [], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in secret_scan.redact(table, ratios).collect()}
    assert masked[3] == "see [secret] here" and masked[4] == texts[4] and masked[6] is None


def test_random_runs_inside_words_and_of_letters_alone(spark):
    # All keys are made up for the test.
    path, key, letters = "/services/internal/customers/overview/", "q7Xz2LmP9vRt4YwB8nKd", "qXzLmPvRtYwBnKdGhJsC"
    ordinary = spark.createDataFrame([(i, f"considerations_misunderstandings {path} {'0a1b2c3d' * 2}{i}") for i in range(50)],
                                     "doc_id long, text string")
    ratios = secret_scan.train_models(ordinary)
    access = "AKIA" + "Q7" * 8
    assert secret_scan.masked(f"at {path}{key} now", ratios, "*") == f"at {path}* now"
    assert secret_scan.masked(f"{access}/{key}", ratios, "*") == "*/*"
    assert secret_scan.masked(f"use {letters} now", ratios, "*") == "use * now"
    assert secret_scan.masked(f"{path}considerations", ratios, "*") == f"{path}considerations"


def test_copies_of_a_text_do_not_sway_the_models(spark):
    made = [(i, f"considerations_{i} misunderstandings") for i in range(20)]
    once, often = (spark.createDataFrame(made + made[:1] * n, "doc_id long, text string") for n in (0, 50))
    assert np.array_equal(secret_scan.train_models(once), secret_scan.train_models(often))


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(4)
    data = []
    for i in range(600):
        words = [f"w{'abcdefgh'[k % 8] * (k % 5 + 2)}" for k in rng.integers(0, 400, 40)]
        toxic = i % 4 == 0
        if toxic:
            words[int(rng.integers(0, 40))] = "grumblefink" if i % 8 else "idiot"
        data.append((i, " ".join(words), int(toxic)))
    table = rows.stored(spark.createDataFrame([*data, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int"), "toxic")
    labels = table.where("doc_id % 3 != 0 and doc_id < 900").select("doc_id", "toxic")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table.drop("toxic"), labels).collect()}
    held = [(got[i] >= 0.5) == bool(t) for i, _, t in data if i % 3 == 0]
    assert np.mean(held) > 0.95 and got[900] == got[901] < 0.5 and len(got) == 602


@pytest.mark.parametrize("joined", [1, 2, 3, 4])
def test_close_vectors_share_cells_of_any_size(joined):
    rng = np.random.default_rng(5)
    u, w = rng.standard_normal((2, 3000, 48))
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    w -= (w * u).sum(axis=1, keepdims=True) * u
    w /= np.linalg.norm(w, axis=1, keepdims=True)
    a, b = lattice.cells(u, joined), lattice.cells(0.98 * u + np.sqrt(1 - 0.98 ** 2) * w, joined)
    meet = (a[:, :, :1] == b).any(axis=(1, 2)) | (b[:, :, :1] == a).any(axis=(1, 2))
    assert meet.mean() >= 0.99
    own = a[:, 0, 0]
    assert len(np.unique(own)) > len(own) * (0.3 if joined == 1 else 0.9)


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 7)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 16))
    made = [(i, (centres[i % 4] * (1 + i % 3) + 0.09 * rng.standard_normal(16)).astype("f4").tolist(), i % 4 // 2) for i in range(80)]
    made += [(100, made[0][1], 0), (101, made[0][1], 0), (102, made[0][1], None), (103, None, 0), (104, [0.0] * 16, 0),
             (105, [float("nan")] * 16, 0), (106, [], 1), (107, [1.0, None], 1)]
    got = {r.vec_id: r for r in lattice.group_near_vectors(
        spark.createDataFrame(made, "vec_id long, embedding array<float>, label int")).collect()}
    good = [(i, np.array(v, float), label) for i, v, label in made if i < 102]
    links = {i: {j for j, w, m in good if j != i and m == label
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for i, v, label in good}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    for i, r in got.items():
        assert (r.n_links, r.component_id, r.kept) == (len(links.get(i, ())), root.get(i, i), root.get(i, i) == i)
    assert any(links.values()) and len(got) == len(made)
