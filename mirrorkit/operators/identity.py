"""Group accounts that belong to one person: connected components over shared identifiers.

Accounts and identifiers (a normalised email, a phone's digits) form a bipartite graph
with one edge per account and identifier. Labels start as the account id; each round
takes, per identifier, the smallest label of its accounts and gives it back to them,
then jumps every label to the label of the account it names, which halves long chains.
Rounds repeat until no label changes, so the result is exact. No pairs of accounts are
ever formed, so an identifier shared by a third of all accounts costs one aggregate
row per task. Each round's labels are checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.text import digits_only, norm_email

# Rounds after which the propagation is considered broken rather than slow.
MAX_ROUNDS = 1000


class NoConvergence(RuntimeError):
    """Raised if labels still change after MAX_ROUNDS rounds."""


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """``node, component``: the smallest node id connected to each node through shared keys.

    ``nodes`` holds every node once in column ``node``; ``edges`` links nodes to keys.
    """
    links = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    labels = nodes.select(F.col(node).alias("n"), F.col(node).alias("label"))
    for _ in range(MAX_ROUNDS):
        key_label = links.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        offered = links.join(key_label, "k").groupBy("n").agg(F.min("kl").alias("offer"))
        stepped = labels.join(offered, "n", "left").select(
            "n", F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.col("label").alias("before"))
        jump = stepped.select(F.col("n").alias("target"), F.col("label").alias("via"))
        jumped = stepped.join(jump, stepped["label"] == jump["target"], "left").select(
            "n", F.least("label", F.coalesce("via", "label")).alias("label"), "before")
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.select("n", "label")
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
    raise NoConvergence(f"labels still changing after {MAX_ROUNDS} rounds")


def shopper_identity_groups(shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """``shopper_id, group_id`` for every shopper row.

    Shoppers are linked by an email equal after trimming and lower-casing, or by
    addresses of both carrying the same phone digits. Addresses of unknown customers
    and empty phones link nothing.
    """
    ids = shoppers.select(F.col("shopper_id").alias("node")).distinct()
    by_email = shoppers.where(F.col("email").isNotNull()).select(
        F.col("shopper_id").alias("node"), F.concat(F.lit("e:"), norm_email(F.col("email"))).alias("key"))
    phones = addresses.select(F.col("id_customer").alias("node"),
                              digits_only(F.col("phone")).alias("digits"))
    by_phone = (phones.where(F.col("digits").isNotNull()).join(ids, "node", "left_semi")
                .select("node", F.concat(F.lit("p:"), F.col("digits")).alias("key")))
    groups = connected_components(ids, by_email.unionByName(by_phone))
    return shoppers.select("shopper_id").join(
        groups.select(F.col("node").alias("shopper_id"), F.col("component").alias("group_id")),
        "shopper_id")
