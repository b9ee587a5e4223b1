"""A manifest of a dataset: one hash for all of it, and a witness per row that the row belongs to it.

Rows are the leaves of one tree per source, in the order of their ids, and the sources' roots are
the leaves of a last tree. A node is the hash of up to ``FANOUT`` consecutive nodes below it.

Trees grow by appending. A leaf that is appended gets a partial witness, the nodes to its left in
its still open run; each sibling that is completed later extends the witnesses of all leaves
under that run. Sources are cut into aligned blocks of leaves, each appended by one task. The roots
of the blocks are then appended to the level above in the same way, so a source may hold any share
of the rows, and the witness of a row is its own in the block and the block's in what is above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.llm.lattice import in_groups
from mirrorkit.llm.rows import stored

FANOUT = 3
# Levels that one task appends at once: a block has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
WITNESS = "array<struct<left:binary,right:binary>>"


def node_hash(children: Sequence[bytes]) -> bytes:
    """The parent of nodes: the SHA-256 of their hexadecimal digests in a row."""
    return hashlib.sha256("".join(child.hex() for child in children).encode()).digest()


class Appender:
    """A tree of known height to which leaves are appended from left to right.

    ``witnesses[i]`` holds for each level below the root the siblings to the left and to the right
    of leaf ``i`` or of the node above it.
    """

    def __init__(self, height: int):
        self.height = height
        self.open: list[list[tuple[bytes, list[int]]]] = [[] for _ in range(height)]
        self.witnesses: list[list[list[bytes]]] = []
        self.root: bytes | None = None

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, digest, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: bytes, leaves: list[int]) -> None:
        if level == self.height:
            self.root = digest
            return
        run = self.open[level]
        for _, earlier in run:
            for leaf in earlier:
                self.witnesses[leaf][level][1] += digest
        before = b"".join(sibling for sibling, _ in run)
        for leaf in leaves:
            self.witnesses[leaf].append([before, b""])
        run.append((digest, leaves))
        if len(run) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self._add(level + 1, node_hash([digest for digest, _ in run]), [leaf for _, leaves in run for leaf in leaves])

    def finish(self) -> bytes:
        """Close the runs that no further sibling will complete, and return the root."""
        for level in range(self.height):
            if self.open[level]:
                self._close(level)
        return self.root


def height_of(leaves: int) -> int:
    """Levels between ``leaves`` nodes and the one node above all of them."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """The hash of some columns of a row: byte count and value of each as text, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``place`` from 0 within its ``tree``, by ``order``, and the tree's ``size``.

    Nodes are sorted by range over many tasks, with a number that tells equal ones apart, so no
    tree and no key has to fit into one task.
    """
    told_apart = stored(nodes.withColumn("no", F.monotonically_increasing_id()), "tree_nodes")
    keys = ["tree", *order, "no"]
    ranged = stored(told_apart.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "part", F.spark_partition_id()).withColumn("no", F.monotonically_increasing_id()), "ordered_nodes")
    parts = ranged.groupBy("tree", "part").agg(F.min("no").alias("first"), F.count("*").alias("here"))
    whole_tree = Window.partitionBy("tree")
    before = whole_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("here").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("here").over(whole_tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("no") + F.col("shift")).drop("no", "part", "shift")


def _witnessed(nodes: DataFrame) -> DataFrame:
    """Add ``witness`` and ``root`` to the nodes ``tree, place, size, digest`` of any number of trees."""
    per_block = FANOUT ** BLOCK_LEVELS
    columns = [c for c in nodes.columns if c not in ("place", "size")]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name in columns)
    blocks = nodes.withColumn("block", F.floor(F.col("place") / per_block))

    def append(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in in_groups(batches, ["tree", "block"]):
            size = int(group["size"].iat[0])
            tree = Appender(BLOCK_LEVELS if size > per_block else height_of(size))
            for digest in group["digest"]:
                tree.append(digest)
            root = tree.finish()
            witness = [[{"left": left, "right": right} for left, right in w] for w in tree.witnesses]
            yield group[[*columns, "block"]].assign(block_size=-(-size // per_block), witness=witness, root=root)

    done = stored(blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInPandas(
        append, f"{types}, block long, block_size long, witness {WITNESS}, root binary"), "witnesses")
    if done.where("block_size > 1").isEmpty():
        return done.drop("block", "block_size")
    above = _witnessed(done.groupBy("tree", F.col("block").alias("place"), F.col("block_size").alias("size")).agg(
        F.first("root").alias("digest")).withColumn("under", F.col("place")))
    above = above.select("tree", F.col("under").alias("block"), F.col("witness").alias("further"), F.col("root").alias("top"))
    return done.join(above, ["tree", "block"]).select(
        *columns, F.concat("witness", "further").alias("witness"), F.col("top").alias("root"))


def build_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_col: str = "doc_id", source_col: str = "source", kept: Sequence[str] = ()) -> DataFrame:
    """``doc_id, source, leaf, witness, subroot, root`` and ``kept`` text or binary columns, for every input row.

    ``leaf`` is the hash of ``columns``; leaves of one source follow each other by id, nulls first,
    and equal ids by leaf. Sources follow each other by their UTF-8 bytes, a null source first.
    ``witness`` lists the siblings of each level from the leaf to the root. A run may have one
    node, which is hashed alone; the single leaf of a source is that source's root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         leaf_hash(columns).alias("digest"), *[F.col(c).alias(f"kept_{c}") for c in kept])
    # Ids travel as text, which keeps large ones exact beside nulls.
    placed = _placed(leaves, ["doc_id", "digest"])
    rows = _witnessed(placed.withColumn("doc_id", F.col("doc_id").cast("string")))
    sources = rows.groupBy(F.lit("").alias("tree"), F.col("tree").alias("name")).agg(F.first("root").alias("digest"))
    roots = _witnessed(_placed(sources, ["name"])).select(
        F.col("name").alias("tree"), F.col("witness").alias("further"), F.col("root").alias("top"))
    return rows.join(roots, "tree").select(
        F.col("doc_id").cast(docs.schema[id_col].dataType), "source", F.col("digest").alias("leaf"), F.concat("witness", "further").alias("witness"),
        F.col("root").alias("subroot"), F.col("top").alias("root"), *[F.col(f"kept_{c}").alias(c) for c in kept])


def hex_text(digests: Column) -> Column:
    """Digests in a row as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness lead to; it equals the dataset's if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf

    def up(node: Column, siblings: Column) -> Column:
        return F.unhex(F.sha2(F.concat(hex_text(siblings["left"]), hex_text(node), hex_text(siblings["right"])), 256))

    return F.aggregate(witness, start, up)


def witness_hash(witness: Column | str) -> Column:
    """One hash for all siblings of a witness, level by level and left to right."""
    siblings = F.transform(witness, lambda w: F.concat(hex_text(w["left"]), hex_text(w["right"])))
    return F.sha2(F.array_join(siblings, ""), 256)
