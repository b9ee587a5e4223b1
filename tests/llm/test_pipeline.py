"""Each stage of the corpus pipeline on odd rows. All texts and keys are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from mirrorkit.llm.rows import stored

SCHEMA = "doc_id long, text string, n_chars int, row_no string, score string"
LONG = " ".join(f"ordinary{i} words" for i in range(30_000))
TEXTS = [None, "", "same text here", "same  text here", "key token=q7Xz2LmP9vRt4YwB8nKd", LONG, LONG.replace("ordinary7 ", "usual "), "é 漢字"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 0, int(i % 4 == 0)) for i in range(3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "r", None) for i, t in enumerate(TEXTS)]
    return stored(spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], SCHEMA), "pipeline_docs")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, docs, folder, name):
    out = STAGES[name](spark, docs, folder)
    assert out.columns == docs.columns and 0 < out.count() <= docs.count()
    none = STAGES[name](spark, stored(docs.limit(0), "none"), folder)
    assert none.columns == docs.columns and none.count() == 0


def test_stages_decide_by_text(spark, docs, folder):
    left = {r.doc_id: r.text for r in STAGES["exact dedup"](spark, docs, folder).collect()}
    assert left.keys() == {0, 3, 4, 5, 6, 7, None}
    near = {r.doc_id for r in STAGES["SimHash near-dedup"](spark, docs, folder).collect()}
    assert 5 in near and 6 not in near and 0 in near and 1 not in near
    masked = {r.doc_id: (r.text, r.n_chars) for r in STAGES["secret scans"](spark, docs, folder).collect()}
    assert masked[4] == ("key [secret]", 12) and masked[0] == (None, None) and masked[5] == (LONG, len(LONG))
    assert STAGES["secret scans"](spark, docs.drop("n_chars"), folder).count() == docs.count()


def test_packing_holds_every_document(spark, docs, folder):
    packed = STAGES["best-fit packing"](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {*range(len(TEXTS)), None} and all(r.length <= 2048 for r in packed)
    assert STAGES["best-fit packing"](spark, stored(docs.limit(0), "none"), folder).count() == 0
