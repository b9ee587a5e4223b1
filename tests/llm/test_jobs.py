"""What the corpus jobs return, against plain readings of the same tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from mirrorkit.llm import jobs

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SECRETS = [("assign", re.compile(r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
           ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile(r"[0-9a-f]+"), 0, 16)]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_license_phrases_stand_where_their_words_do(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.license_mentions(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = sorted((i, label) for phrase, label in PHRASES.items() for parts in [phrase.split()]
                        for i in range(len(words)) if words[i:i + len(parts)] == parts)
        row, labels = got[key], {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))  | {""}
        assert row.labels == ",".join(sorted(set(row.labels.split(",")))) and 0 <= row.score <= 1


def test_secrets_of_known_form_are_counted_and_placed(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, form, part, least) in enumerate(SECRETS)
                 for m in form.finditer(text) if len(m[part]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row = got[key]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for _, _, k, _ in spans) for kind, *_ in SECRETS)
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_shards_hold_sizes_and_checksums(spark, folder, texts):
    got = jobs.shard_documents(spark, folder).collect()
    assert {r.doc_id for r in got} == texts.keys() and len(got) == len(texts)
    for r in got:
        octets = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(octets) + 8, zlib.crc32(octets), "key")
        assert 0 <= r.shard < jobs.SHARDS and r.grown_shard in (r.shard, jobs.SHARDS)


def test_remaining_text_matches_its_digest(spark, folder, texts):
    for r in jobs.repeated_passages(spark, folder).collect():
        octets = texts[r.doc_id].encode()
        assert r.n_bytes == len(octets) and (r.n_removed == 0) == (r.n_spans == 0)
        if r.n_removed == 0:
            assert r.kept_sha256 == hashlib.sha256(octets).hexdigest() and r.text == texts[r.doc_id]
        else:
            assert 400 <= r.n_removed <= r.n_bytes
