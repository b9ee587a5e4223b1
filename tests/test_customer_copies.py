"""Customer histories against SQL and snapshots; what masked copies keep and hide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import changes, history
from mirrorkit.plans import customer_jobs
from tests.oracle import assert_same_rows, duck_rows

MASKED = ("email", "first_name", "last_name", "secure_key")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(customer_jobs.shopper_history(spark, path), duck_rows(path, history.SHOPPER_HISTORY_SQL))


def test_versions_valid_at_a_time_are_its_snapshot(spark, sf001):
    at = "2024-11-15 00:00:00"
    moment = F.lit(at).cast("timestamp_ntz")
    base, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("shopper", "change_log"))
    valid = history.shopper_history(base, log).where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= moment))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*changes.SHOPPER_COLUMNS)
    snapshot = changes.snapshot_as_of(base, log, at).select(*changes.SHOPPER_COLUMNS)
    assert snapshot.count() > 0
    assert valid.exceptAll(snapshot).isEmpty() and snapshot.exceptAll(valid).isEmpty()


def test_masks_keep_equality_and_hide_values(spark, sf001):
    source = {r["shopper_id"]: r for r in spark.read.parquet(f"{sf001}/shopper.parquet").collect()}
    copies = [{r["shopper_id"]: r for r in customer_jobs.masked_customer_copy(spark, sf001, secret).collect()}
              for secret in (b"one", b"one", b"two")]
    assert copies[0] == copies[1] and copies[0].keys() == source.keys()
    for column in MASKED:
        pairs = set()
        for key, row in source.items():
            value, mask = row[column], copies[0][key][column]
            assert (value is None) == (mask is None)
            if value is not None:
                assert mask != value and mask != copies[2][key][column]
                pairs.add((value.strip().lower() if column == "email" else value, mask))
        assert len(pairs) == len({v for v, _ in pairs}) == len({m for _, m in pairs})
    for key, row in source.items():
        copy = copies[0][key]
        assert copy["note"] is None
        assert copy["birthday"] == (row["birthday"] and row["birthday"].replace(month=1, day=1))
        assert all(copy[c] == row[c] for c in row.asDict() if c not in (*MASKED, "note", "birthday"))
