"""The history that runs of the whole refresh schedule leave behind."""

from __future__ import annotations

from mirrorkit.plans.refresh_history import refresh_report_history


def test_two_runs_of_the_schedule(spark, sf001):
    rows = refresh_report_history(spark, sf001).collect()
    runs = [sorted((r for r in rows if r["run_no"] == n), key=lambda r: r["started_at"]) for n in (1, 2)]
    assert len(runs[0]) + len(runs[1]) == len(rows) > 0
    assert [r[1:5] for r in runs[0]] == [r[1:5] for r in runs[1]]
    assert [r["group_name"] for r in runs[0]] == sorted(r["group_name"] for r in runs[0])
    assert len({(r["group_name"], r["table_name"]) for r in runs[0]}) == len(runs[0])
    for r in runs[0]:
        assert r["source_rows"] == r["target_rows"] == spark.read.parquet(f"{sf001}/{r['table_name']}.parquet").count()
    ordered = runs[0] + runs[1]
    assert all(r["started_at"] <= r["ended_at"] for r in ordered)
    assert all(a["ended_at"] <= b["started_at"] for a, b in zip(ordered, ordered[1:]))
