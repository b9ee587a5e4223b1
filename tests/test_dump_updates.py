"""Loading newer dump exports into a keyed copy."""

from __future__ import annotations

import pytest

from mirrorkit.operators.merge import KeyedTable
from mirrorkit.operators.sinks import Target
from mirrorkit.operators.watermarks import WatermarkStore
from mirrorkit.plans import dump_jobs
from mirrorkit.sources import dumps


def by_id(rows):
    return {r["id_address"]: tuple(r) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_only_newer_exports_change_the_copy(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines, updates = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("dump_line", "dump_update_line"))
    schema = dumps.schema_from_definition(dumps.table_definition(lines, "address"))
    expected = by_id(dumps.latest_rows(lines, schema, "id_address", "address").collect())
    loaded_until = max(r["dump_file"].split("/")[-2] for r in lines.select("dump_file").distinct().collect() if r["dump_file"])
    rows = dumps.decode_rows(updates, schema, "address", keep_position=True).collect()
    newer = [r for r in rows if r["dump_file"].split("/")[-2] > loaded_until]
    assert 0 < len(newer) < len(rows)
    for r in sorted(newer, key=lambda r: (r["dump_file"], r["line_no"], r["tuple_no"])):
        expected[r["id_address"]] = tuple(r)[3:]
    got = dump_jobs.dump_load_incremental(spark, path).collect()
    assert len(got) == len(expected) and by_id(got) == expected


def test_second_run_loads_nothing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/dump_line.parquet")
    schema = dumps.schema_from_definition(dumps.table_definition(lines, "address"))
    target = Target.create(spark, "dump_twice")
    copy, store = KeyedTable(target, "address", "id_address"), WatermarkStore(target)
    copy.create(dumps.latest_rows(lines, schema, "id_address", "address").limit(0))
    assert dump_jobs.load_new_exports(lines, schema, copy, store)
    first = by_id(copy.read().collect())
    assert first and not dump_jobs.load_new_exports(lines, schema, copy, store)
    assert by_id(copy.read().collect()) == first
