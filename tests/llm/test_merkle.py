"""The dataset manifest against a tree built in one piece, on small rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mirrorkit.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, place int, digest string, no string"


def joined_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def whole_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per leaf the siblings of each level, of a tree that is built level by level."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, k in zip(proofs, at, strict=True):
            first = k - k % merkle.FANOUT
            proof.append(("".join(level[first:k]), "".join(level[k + 1:first + merkle.FANOUT])))
        at = [k // merkle.FANOUT for k in at]
        level = [joined_hash(*level[i:i + merkle.FANOUT]) for i in range(0, len(level), merkle.FANOUT)]
    return level[0], proofs


def manifest(rows: list[tuple]) -> dict:
    """``(doc_id, leaf)`` to the subroots, roots and witnesses of such rows."""
    by_source = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        by_source[source].append((doc_id is not None, doc_id, joined_hash(field(doc_id), field(source), field(text))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: whole_tree([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root, above = whole_tree([trees[s][0] for s in sources])
    out = defaultdict(list)
    for source, further in zip(sources, above, strict=True):
        subroot, proofs = trees[source]
        for (_, doc_id, leaf), proof in zip(sorted(by_source[source]), proofs, strict=True):
            out[doc_id, leaf].append((subroot, root, proof + further))
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_witnesses_equal_those_of_one_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [(i, ("a", "b", "ä", None, "")[min(i % 9, 4)], f"text {i}\n", "t", 1, "d", "n") for i in range(70)]
    rows += [(3, "a", None, None, None, None, None), (3, "a", "", None, None, None, None), rows[5], rows[5],
             (500, "alone", "long " * 200_000, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    built = merkle.build_manifest(docs, columns=["doc_id", "source", "text"], kept=["text"])
    got, want = defaultdict(list), manifest(rows)
    for r in built.withColumn("folded", merkle.folded("leaf", "witness")).withColumn("all", merkle.witness_hash("witness")).collect():
        witness = [(w.left.hex(), w.right.hex()) for w in r.witness]
        got[r.doc_id, r.leaf.hex()].append((r.subroot.hex(), r.root.hex(), witness))
        assert r.folded == r.root and r.all == joined_hash(*[part for pair in witness for part in pair])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("x").alias("text"))
    columns = ["doc_id", "source", "text"]
    changed = merkle.leaf_hash(["doc_id", "source", F.when(F.col("doc_id") == 7, "y").otherwise(F.col("text"))])
    built = merkle.build_manifest(docs.withColumn("now", changed), columns, kept=["now"])
    wrong = built.where(merkle.folded("now", "witness") != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [7]


def test_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert merkle.build_manifest(none, ["doc_id"]).count() == 0
    one = merkle.build_manifest(spark.createDataFrame([(None, None, None, "", 0, "", "")], SCHEMA), ["doc_id", "text"]).first()
    assert one.leaf == one.subroot == one.root and one.witness == []
    assert one.leaf.hex() == joined_hash("-", "-")
