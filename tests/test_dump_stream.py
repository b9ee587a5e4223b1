"""Dump files that have arrived together are loaded together."""

from __future__ import annotations

from pathlib import Path

from mirrorkit.streaming.dumps import ingest_dump_stream
from mirrorkit.streaming.sinks import BatchLog


def test_waiting_files_share_a_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(4):
        (tmp_path / "in" / f"t.{i}.sql").write_text(f"INSERT INTO `t` VALUES ({i});\n")
    schema = spark.createDataFrame([], "id int").schema
    rows, rejected = BatchLog(str(tmp_path / "rows")), BatchLog(str(tmp_path / "rejected"))
    ingest_dump_stream(spark, str(tmp_path / "in"), "t", schema, rows, rejected, str(tmp_path / "progress"))
    assert sorted(r.id for r in rows.read_all(spark, schema).collect()) == [0, 1, 2, 3]
    assert len(list(Path(rows.folder).glob("batch_id=*"))) == 1
