"""Placement of rows on shards by descending a weighted hash tree.

A cluster is a tree of regions, racks and shards. Each row draws a value for every child
of the node it has reached; the child with the smallest draw, scaled by its weight, wins.
A child's chance is its share of its siblings' weight, and draws depend on the row's key
and the child alone. When weights change, rows move only between a changed subtree and
its siblings. A shard added in a region of its own changes no other subtree's weight, so
rows move to it and nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import rank_within


@dataclass(frozen=True)
class Shard:
    """One shard and its place in the cluster; ``weight`` is its share of rows."""

    shard: int
    region: int
    rack: int
    weight: float = 1.0


def regular_cluster(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and regions in order."""
    return [Shard(s, s // (per_rack * racks_per_region), s // per_rack) for s in range(shards)]


def with_new_shard(cluster: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The cluster with one more shard, in a region and rack of its own."""
    return [*cluster, Shard(max(s.shard for s in cluster) + 1, max(s.region for s in cluster) + 1,
                            max(s.rack for s in cluster) + 1, weight)]


def _winner(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the smallest weighted draw among ``weights`` (child: weight)."""
    draws = []
    for child, weight in sorted(weights.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}/{child}"), key), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(2.0 ** -53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def _totals(shards: Sequence[Shard], level: str) -> dict[int, float]:
    totals: dict[int, float] = {}
    for s in shards:
        totals[getattr(s, level)] = totals.get(getattr(s, level), 0.0) + s.weight
    return {k: w for k, w in totals.items() if w > 0}


def shard_of(key: Column, cluster: Sequence[Shard]) -> Column:
    """The shard that a key belongs to; all null keys belong together on one shard."""
    def descend(shards: Sequence[Shard], levels: Sequence[str]) -> Column:
        weights = _totals(shards, levels[0])
        if len(levels) == 1:
            return _winner(key, levels[0], weights)
        chosen, out = _winner(key, levels[0], weights), None
        for child in sorted(weights):
            below = descend([s for s in shards if getattr(s, levels[0]) == child], levels[1:])
            out = F.when(chosen == child, below) if out is None else out.when(chosen == child, below)
        return out

    return descend(list(cluster), ("region", "rack", "shard"))


def place_documents(docs: DataFrame, cluster: Sequence[Shard], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot and the shard after growth.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts no bytes and has
    the checksum of an empty one. ``slot`` numbers the rows of a shard from 0 without gaps.
    ``grown_shard`` is the shard once the cluster has one more, see ``with_new_shard``.
    Rows that repeat an id land on one shard, in slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), cluster).alias("shard"),
        shard_of(F.col(id_col), with_new_shard(cluster)).alias("grown_shard"),
    )
    return rank_within(placed, "shard", ("doc_id", "size", "text_crc32"), "slot")
