"""Keys, references, differences and rows under other keys, against plain searches in memory."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import discovery, reconcile, shop
from mirrorkit.operators.compare import sync_report
from mirrorkit.plans import check_jobs, shop_jobs

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])


def table(spark, path, name):
    return spark.read.parquet(f"{path}/{name}.parquet")


@FOLDERS
def test_keys_are_all_smallest_ones(spark, request, folder, monkeypatch):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 50)  # so that most sets are tested on all rows
    path, want = request.getfixturevalue(folder), set()
    for name in (*check_jobs.LINKED_TABLES, "shopper_replica"):
        df = table(spark, path, name)
        rows, found = [tuple(r) for r in df.collect()], []
        for size in (1, 2, 3):
            for places in combinations(range(len(df.columns)), size):
                if not any(set(k) <= set(places) for k in found) and len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                    found.append(places)
                    want.add((name, ",".join(df.columns[i] for i in places), size, any(r[i] is None for r in rows for i in places)))
    assert {tuple(r) for r in check_jobs.find_unique_keys(spark, path).collect()} == want


def test_a_repeated_row_leaves_no_key(spark):
    twice = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    assert discovery.find_unique_keys(twice) == []
    swapped = spark.createDataFrame([(None, 5), (5, None), (5, 5)], "a int, b int")
    assert discovery.find_unique_keys(swapped) == [("a", "b")]


def test_sets_with_copies_are_ruled_out_by_a_part_of_the_digests(spark, monkeypatch):
    monkeypatch.setattr(discovery, "row_digest", counted := Counted(discovery.row_digest))
    rows = spark.range(2000).selectExpr("id AS a", "id % 1000 AS b", "id % 999 AS c")
    assert discovery._repeated_sets(rows, [("a",), ("b",), ("c",), ("b", "c")]) == {("b",), ("c",)}
    # One digest per column, however many sets are searched.
    assert counted.calls == 3


@pytest.mark.parametrize("most", [250_000, 1])
def test_larger_sets_are_searched_in_rows_that_share_a_value(spark, monkeypatch, most):
    searched, search = {}, discovery._repeated_sets

    def noted(df, sets):
        searched.update(dict.fromkeys(sets, df.count()))
        return search(df, sets)

    monkeypatch.setattr(discovery, "_repeated_sets", noted)
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 50)
    monkeypatch.setattr(discovery, "MOST_REPEATED", most)
    # Column a repeats only in the last six rows: a null three times, 7 twice more.
    rows = spark.range(1000).selectExpr("CASE WHEN id > 996 THEN NULL WHEN id > 994 THEN 7 ELSE id END AS a",
                                        "id % 2 AS b", "id % 3 AS c", "id % 5 AS d", "CAST(NULL AS INT) AS e")
    assert discovery.find_unique_keys(rows) == [("a", "c"), ("a", "d")]
    # Too many repeated values to send to all tasks: all rows are searched, with the same result.
    assert {searched["a", other] for other in "bcde"} == {6 if most > 1 else 1000}


class Counted:
    """A function that counts its calls."""

    def __init__(self, function):
        self.function, self.calls = function, 0

    def __call__(self, *args):
        self.calls += 1
        return self.function(*args)


@FOLDERS
def test_references_match_all_column_pairs(spark, request, folder):
    path, values = request.getfixturevalue(folder), {}
    for name in check_jobs.LINKED_TABLES:
        df = table(spark, path, name)
        for i, (column, kind) in enumerate(df.dtypes):
            if kind in ("tinyint", "int", "bigint", "string"):
                values[name, column] = (kind == "string", Counter(r[i] for r in df.collect() if r[i] is not None))
    want = {}
    for a, (a_text, held) in values.items():
        for b, (b_text, to) in values.items():
            found = len(held.keys() & to.keys())
            if a != b and a_text == b_text and held and max(to.values(), default=2) == 1 and found * 100 >= 95 * len(held):
                want[a + b] = (len(held), len(held) - found, len(to))
    least = defaultdict(list)
    for (t, c, *_), (*_, to) in want.items():
        least[t, c].append(to)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in check_jobs.find_references(spark, path).collect()}
    assert got == {k: (*v, v[2] == min(least[k[:2]])) for k, v in want.items()}
    whole = {r.relation for r in shop_jobs.orphan_references(spark, path).collect() if r.child_rows and not r.orphan_rows}
    for relation, child, column, parent, key in shop.REFERENCES:
        assert relation not in whole or (child, column, parent, key) in got


@pytest.mark.parametrize("cells", [256, 4])
@FOLDERS
def test_differences_are_complete_for_any_size_of_the_exchange(spark, request, folder, cells):
    path = request.getfixturevalue(folder)
    source, target = (table(spark, path, n) for n in ("shopper", "shopper_replica"))
    here, there = (Counter(tuple(r) for r in df.collect()) for df in (source, target))
    want = {("source", *row): n for row, n in (here - there).items()} | {("target", *row): n for row, n in (there - here).items()}
    got = reconcile.reconcile_by_difference(source, target, cells).collect()
    assert {(r.side, *tuple(r)[2:]): r.copies for r in got} == want and len(got) == len(want)
    assert reconcile.reconcile_by_difference(source, source).isEmpty()


def test_what_is_sent_follows_the_difference(spark):
    rows = spark.range(50_000).withColumn("v", F.col("id") % 7)
    ids = [reconcile._row_ids(df) for df in (rows, rows.where("id != 77"))]
    assert all(reconcile.summary(side, 0).count() <= 3 * reconcile.PART_CELLS for side in ids)
    assert reconcile.differing_ids(*ids).count() == 1


@FOLDERS
def test_rekeyed_rows_pair_by_count(spark, request, folder):
    path = request.getfixturevalue(folder)
    source, target = (table(spark, path, n) for n in ("shopper", "shopper_replica"))
    # Made-up copies under new keys, two of one content.
    moved = source.where("shopper_id < 12").withColumn("shopper_id", F.col("shopper_id") + 900_000)
    twice = source.where("shopper_id = 3").withColumn("shopper_id", F.lit(950_000).cast("long"))
    target = target.where("shopper_id >= 12").unionByName(moved).unionByName(twice)
    here, there = (Counter(tuple(r) for r in df.collect()) for df in (source, target))
    left = defaultdict(lambda: ([], []))
    for side, rest in enumerate((here - there, there - here)):
        for (key, *content) in sorted(rest.elements(), key=lambda r: r[0]):
            left[tuple(content)][side].append(key)
    want = sorted(pair for a, b in left.values() for pair in zip(a, b, strict=False))
    got = sorted(tuple(r) for r in reconcile.rekeyed_rows(source, target, "shopper_id").collect())
    assert got == want and len(got) >= 10 and all(a != b for a, b in got)
    report = sync_report(source, target, "shopper").first()
    assert len(got) <= min(report.missing_rows, report.extra_rows)
