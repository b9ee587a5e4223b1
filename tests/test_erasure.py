"""Erased customers leave no personal data in any copy, nor in the files of replaced copies."""

from __future__ import annotations

from collections import Counter

import pytest

from mirrorkit.operators.erasure import erase_deleted_customers
from mirrorkit.operators.sinks import Target
from mirrorkit.plans import customer_jobs, dump_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_receipts_and_copies_match_the_flags(spark, request, folder):
    path, target = request.getfixturevalue(folder), Target.create(spark, "erased")
    source = {n: spark.read.parquet(f"{path}/{n}.parquet").collect() for n in ("shopper", "shop_order", "change_log")}
    source["address"] = dump_jobs.dump_load_latest(spark, path).collect()
    gone = {r.shopper_id for r in source["shopper"] if r.deleted == 1}
    addresses = Counter(r.id_customer for r in source["address"])
    records = Counter(r.row_key for r in source["change_log"] if r.source_table == "shopper")
    gifts = Counter(r.shopper_id for r in source["shop_order"] if r.gift_message is not None)
    got = customer_jobs.erase_deleted_customers(spark, path, target).collect()
    assert {tuple(r) for r in got} == {(i, addresses[i], records[i], gifts[i]) for i in gone} and len(got) == len(gone) > 0

    kept = {"shopper": [r for r in source["shopper"] if r.shopper_id not in gone],
            "address": [r for r in source["address"] if r.id_customer not in gone],
            "change_log": [r for r in source["change_log"] if r.source_table != "shopper" or r.row_key not in gone]}
    for name, rows in kept.items():
        assert Counter(map(tuple, target.read(name).collect())) == Counter(map(tuple, rows))
    columns = target.read("shop_order").columns
    message = columns.index("gift_message")
    want = Counter(tuple(None if i == message and r.shopper_id in gone else v for i, v in enumerate(r)) for r in source["shop_order"])
    assert Counter(map(tuple, target.read("shop_order").collect())) == want
    tables = [t.name for t in spark.catalog.listTables(target.namespace) if "__v" in t.name and not t.name.startswith("erasure")]
    assert len(tables) == 4
    assert erase_deleted_customers(target).isEmpty()
