"""Subsets of linked tables: against SQL, their references, and tables that refer in circles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import shop
from mirrorkit.operators.subset import Reference, subset_with_references
from mirrorkit.plans import customer_jobs
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_subset_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(customer_jobs.subset_with_references(spark, path),
                     duck_rows(path, customer_jobs.SUBSET_WITH_REFERENCES_SQL))


def test_copied_references_dangle_only_if_they_did(spark, odd_dir):
    references = [Reference(child, column, parent) for _, child, column, parent, _ in shop.REFERENCES]
    tables = {n: spark.read.parquet(f"{odd_dir}/{n}.parquet") for ref in references for n in (ref.child, ref.parent)}
    copy = subset_with_references(tables, references, "voucher", F.col("voucher_id") % 7 == 0)
    assert copy["voucher"].count() > 0 and copy["shop_order"].count() == 0
    for child, column, parent, key in (r[1:] for r in shop.REFERENCES):
        there = copy[child].where(F.col(column).isNotNull()).select(column).distinct()
        lost = there.join(copy[parent].select(F.col(key).alias("k")), F.col(column) == F.col("k"), "left_anti")
        assert lost.join(tables[parent].select(F.col(key).alias("k")), F.col(column) == F.col("k"), "left_semi").isEmpty()


def test_circles_end(spark):
    # Each row refers to the next one and the last to the first.
    staff = spark.range(10).selectExpr("id AS staff_id", "(id + 1) % 10 AS boss_id", "id % 2 AS team_id")
    team = spark.createDataFrame([(0, 3), (1, None), (2, 5)], "team_id long, lead_id long")
    references = [Reference("staff", "boss_id", "staff"), Reference("staff", "team_id", "team"), Reference("team", "lead_id", "staff")]
    copy = subset_with_references({"staff": staff, "team": team}, references, "staff", F.col("staff_id") == 4)
    assert copy["staff"].count() == 10 and sorted(r.team_id for r in copy["team"].collect()) == [0, 1]
    none = subset_with_references({"staff": staff, "team": team}, references, "team", F.lit(False))
    assert none["staff"].isEmpty() and none["team"].isEmpty() and none["team"].columns == team.columns
