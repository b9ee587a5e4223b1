"""Connected components of a graph given as links, without gathering a component anywhere.

Alternates two steps until nothing changes: every node's larger neighbours, then its
smaller ones, are relinked to the smallest node it knows. Both are an aggregation and a
merge join, so a component may be larger than any task and no list of nodes is broadcast.
The number of rounds grows with the logarithm of the longest chain. Each round is stored in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import stored

# Rounds after which relinking is considered broken rather than slow.
MAX_ROUNDS = 200


class NoConvergence(RuntimeError):
    """Raised if links still change after MAX_ROUNDS rounds."""


def _relinked(links: DataFrame, larger: bool) -> DataFrame:
    """``u, v`` with u > v: neighbours of each node, linked to the smallest of them.

    ``larger`` looks at all neighbours and relinks the larger ones; otherwise only the
    smaller neighbours are looked at and relinked, the node itself included.
    """
    down = links.select("u", "v")
    sides = down.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else down
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("m", "u").alias("m"))
    joined = sides.join(least.hint("merge"), sides["u"] == least["node"])
    if larger:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").unionByName(
            least.select(F.col("node").alias("u"), F.col("m").alias("v")))
    return out.distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: for every node that has a link, the smallest node it reaches.

    ``links`` holds one row per link between ``a`` and ``b``, in any order and repeated at
    will; links of a node to itself and links with a null end are ignored.
    """
    now = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(),
                 "links")
    mark = _mark(now)
    for _ in range(MAX_ROUNDS):
        if mark[0] == 0:
            break
        now = stored(_relinked(_relinked(now, larger=True), larger=False), "links")
        mark, before = _mark(now), mark
        if mark == before:
            break
    else:
        raise NoConvergence(f"links still changing after {MAX_ROUNDS} rounds")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _mark(links: DataFrame) -> tuple:
    """A digest of a set of links: equal sets have equal digests."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(h)).first())
