"""Identity groups against union-find; the redemption model's ranking quality."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mirrorkit.operators import identity
from mirrorkit.plans import customer_jobs, dump_jobs


def union_find_groups(shoppers, addresses):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = {r["shopper_id"] for r in shoppers}
    for i in ids:
        parent[i] = i
    owner: dict[str, int] = {}
    for r in shoppers:
        key = "e:" + r["email"].strip(" \t\r\n\x0b\f").lower()
        if key in owner:
            union(owner[key], r["shopper_id"])
        else:
            owner[key] = r["shopper_id"]
    for a in addresses:
        digits = re.sub(r"[^0-9]", "", a["phone"] or "")
        if not digits or a["id_customer"] not in ids:
            continue
        key = "p:" + digits
        if key in owner:
            union(owner[key], a["id_customer"])
        else:
            owner[key] = a["id_customer"]
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_groups_match_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    shoppers = spark.read.parquet(f"{path}/shopper.parquet").collect()
    addresses = dump_jobs.dump_load_table(spark, path).select("id_customer", "phone").collect()
    want = union_find_groups(shoppers, addresses)
    got = customer_jobs.shopper_identity_groups(spark, path).collect()
    assert len(got) == len(shoppers)
    assert {r["shopper_id"]: r["group_id"] for r in got} == want


def test_long_chain_converges(spark):
    # Made-up chain: account i shares a key with account i + 1, so labels must travel far.
    nodes = spark.range(1, 201).select(F.col("id").alias("node"))
    edges = nodes.select("node", F.col("node").cast("string").alias("key")).unionByName(
        nodes.where("node > 1").select("node", (F.col("node") - 1).cast("string").alias("key")))
    got = identity.connected_components(nodes, edges).collect()
    assert {r["component"] for r in got} == {1}


def auc(scores_labels):
    pos = [s for s, y in scores_labels if y == 1]
    neg = [s for s, y in scores_labels if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_ranks_redeemers_first(spark, request):
    path = request.getfixturevalue("sf001").replace("sf0.01", "sf0.1")
    scores = customer_jobs.voucher_redemption_propensity(spark, path)
    labels = (spark.read.parquet(f"{path}/order_voucher.parquet").select("voucher_id").distinct()
              .withColumn("y", F.lit(1)))
    rows = scores.join(labels, "voucher_id", "left").fillna(0, ["y"]).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len(rows) >= 100
    assert auc([(r["score"], r["y"]) for r in rows]) >= 0.62
    again = {r["voucher_id"]: r["score"] for r in customer_jobs.voucher_redemption_propensity(
        spark, path).collect()}
    assert again == {r["voucher_id"]: r["score"] for r in rows}


def test_propensity_scores_only_new_personal_vouchers(spark, sf001):
    got = {r[0] for r in customer_jobs.voucher_redemption_propensity(spark, sf001).collect()}
    v = spark.read.parquet(f"{sf001}/voucher.parquet")
    want = {r[0] for r in v.where("shopper_id IS NOT NULL AND date_from >= '2024-07-01'")
            .select("voucher_id").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_master_matches_row_by_row_choice(spark, request, folder):
    path = request.getfixturevalue(folder)
    shoppers = spark.read.parquet(f"{path}/shopper.parquet").collect()
    orders = spark.read.parquet(f"{path}/shop_order.parquet").collect()
    loaded = dump_jobs.dump_load_table(spark, path).select("id_customer", "phone").collect()
    addresses = dump_jobs.dump_load_latest(spark, path).collect()
    group = union_find_groups(shoppers, loaded)

    def latest(rows, tie):
        return max(rows, key=lambda r: (r["date_upd"] is not None, r["date_upd"] or 0, tie(r)), default=None)

    members, homes, bought = ({g: [] for g in group.values()} for _ in range(3))
    for r in shoppers:
        members[group[r["shopper_id"]]].append(r)
    for rows, kept, owner in ((addresses, homes, "id_customer"), (orders, bought, "shopper_id")):
        for r in rows:
            if r[owner] in group and (kept is bought or (r["active"] == 1 and r["deleted"] == 0)):
                kept[group[r[owner]]].append(r)
    got = {r["group_id"]: r for r in customer_jobs.customer_master(spark, path).collect()}
    assert got.keys() == members.keys()
    for g, row in got.items():
        account = latest(members[g], lambda r: -r["shopper_id"])
        home = latest(homes[g], lambda r: r["id_address"])
        valid = [o for o in bought[g] if o["valid"] == 1]
        paid = [o["total_paid"] for o in valid if o["total_paid"] is not None]
        assert (row["accounts"], row["valid_orders"], row["spend"]) == (len(members[g]), len(valid), sum(paid) if paid else None)
        assert (row["email"], row["first_name"], row["last_name"]) == (
            account["email"].strip(" \t\r\n\x0b\f").lower(), account["first_name"], account["last_name"])
        assert (row["iso_country"], row["city"]) == ((home["iso_country"], home["city"]) if home else (None, None))
        assert row["last_order_at"] == max((o["date_add"] for o in bought[g]), default=None)
    assert sum(r["accounts"] for r in got.values()) == len(shoppers)
    assert sum(r["valid_orders"] for r in got.values()) == sum(o["valid"] == 1 and o["shopper_id"] in group for o in orders)
