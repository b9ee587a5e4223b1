"""Find the rows in which two distant tables differ, with traffic that follows the difference.

Each site sums up its rows in an invertible lookup table: a row's id is mixed into three cells.
Taking one site's table from the other's cancels out all rows they share. A cell that is left with
one row gives away that row's id, which is then taken out of its other two cells, and so on until
all cells are empty. Only then is the list known to be complete. A table too small for the
difference is noticed by what remains in it; the ids of such a group are then dealt over eight
groups with a table each. In the end each site sends the rows whose ids were found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.operators.chunks import RANK, rank_rows
from mirrorkit.operators.compare import _same_columns, row_digest

# A group's table has three parts of this many cells and holds about twice as many differences.
PART_CELLS = 256
# Bits of an id that deal the rows of a full group over new groups.
SPLIT_BITS = 3
ID_BITS = 63


class NoConvergence(RuntimeError):
    """Raised if a group of ids cannot be divided further and still does not decode."""


def _row_ids(df: DataFrame) -> DataFrame:
    """``digest, n, high, low``: each distinct row, how often it occurs, and an id of both.

    A row that occurs more often on one side thus has another id on each side.
    """
    rows = df.select(row_digest(df, df.columns).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    high = F.xxhash64("digest", "n").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    return rows.select("digest", "n", high.alias("high"), F.xxhash64("n", "digest").alias("low")).checkpoint()


def _group(high: F.Column, bits: int) -> F.Column:
    return F.shiftright(high, ID_BITS - bits) if bits else F.lit(0).cast("long")


def summary(ids: DataFrame, bits: int, part_cells: int = PART_CELLS) -> DataFrame:
    """What a site sends: ``grp, cell, n, high, low, mark``, one row per used cell of each group."""
    cells = F.array(*[F.shiftrightunsigned("low", 16 * part).bitwiseAND(F.lit(part_cells - 1)) + part * part_cells
                      for part in range(3)])
    mark = F.crc32(F.concat_ws(":", F.col("high").cast("string"), F.col("low").cast("string")).cast("binary"))
    return ids.select(_group(F.col("high"), bits).alias("grp"), F.explode(cells).alias("cell"), "high", "low",
                      mark.alias("mark")).groupBy("grp", "cell").agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(c).alias(c) for c in ("high", "low", "mark")])


def decode(cells: dict[int, list[int]], part_cells: int) -> Iterator[tuple[int, int, int]]:
    """``sign, high, low`` of the ids in ``cells`` (``n, high, low, mark``), which are emptied on the way.

    ``sign`` is 1 for ids of the side that counts up. Cells that are not empty afterwards held too many.
    """
    waiting = list(cells)
    while waiting:
        n, high, low, mark = cells[waiting.pop()]
        if abs(n) != 1 or zlib.crc32(f"{high}:{low}".encode()) != mark:
            continue
        places = [((low >> 16 * part) & (part_cells - 1)) + part * part_cells for part in range(3)]
        if not all(place in cells for place in places):
            continue
        yield n, high, low
        for place in places:
            cell = cells[place]
            cells[place] = [cell[0] - n, cell[1] ^ high, cell[2] ^ low, cell[3] ^ mark]
        waiting += places


def _decoded(groups: pd.DataFrame, part_cells: int) -> pd.DataFrame:
    cells = {r.cell: [int(r.n), int(r.high), int(r.low), int(r.mark)] for r in groups.itertuples()}
    found, grp = list(decode(cells, part_cells)), int(groups["grp"].iat[0])
    if any(any(cell) for cell in cells.values()):
        found = [(0, 0, 0)]
    return pd.DataFrame([(grp, *f) for f in found], columns=["grp", "sign", "high", "low"])


def differing_ids(source: DataFrame, target: DataFrame, part_cells: int = PART_CELLS) -> DataFrame:
    """``sign, high, low`` of the ids that only one side has: 1 for the source, -1 for the target."""
    found, bits = None, 0
    while True:
        ours, theirs = summary(source, bits, part_cells), summary(target, bits, part_cells)
        cells = ours.unionByName(theirs.withColumn("n", -F.col("n"))).groupBy("grp", "cell").agg(
            F.sum("n").alias("n"), *[F.bit_xor(c).alias(c) for c in ("high", "low", "mark")])
        # Cells that cancel out still count as cells of a group that differs.
        differ = cells.where("n != 0 OR high != 0 OR low != 0").select("grp").distinct()
        now = cells.join(differ, "grp", "left_semi").groupBy("grp").applyInPandas(
            lambda group: _decoded(group, part_cells), "grp long, sign int, high long, low long").checkpoint()
        done = now.where("sign != 0").select("sign", "high", "low")
        found = done if found is None else found.unionByName(done)
        full = now.where("sign = 0").select("grp")
        if full.isEmpty():
            return found
        if bits + SPLIT_BITS > ID_BITS:
            raise NoConvergence("rows with equal ids do not decode")
        source, target = (side.join(full, _group(F.col("high"), bits) == full["grp"], "left_semi") for side in (source, target))
        bits += SPLIT_BITS


def reconcile_by_difference(source: DataFrame, target: DataFrame, part_cells: int = PART_CELLS) -> DataFrame:
    """``side, copies`` and the row: each distinct row that one side holds more often than the other.

    ``copies`` is how many more the side named has. Nulls equal nulls and text compares byte for byte.
    ``part_cells``, a power of two, sets the size of the first exchange, not the result.
    """
    _same_columns(source, target)
    ids = {"source": _row_ids(source), "target": _row_ids(target)}
    found = differing_ids(ids["source"], ids["target"], part_cells).checkpoint()
    sent = []
    for side, sign, table in (("source", 1, source), ("target", -1, target)):
        named = ids[side].join(found.where(F.col("sign") == sign), ["high", "low"], "left_semi").select("digest", "n")
        rows = table.withColumn("digest", row_digest(table, table.columns)).join(named, "digest")
        sent.append(rows.select("digest", F.struct(*table.columns).alias("row"), (F.col("n") * sign).alias("n")).dropDuplicates(["digest"]))
    more = sent[0].unionByName(sent[1]).groupBy("digest").agg(F.sum("n").alias("n"), F.first("row").alias("row"))
    return more.where("n != 0").select(F.when(F.col("n") > 0, "source").otherwise("target").alias("side"),
                                       F.abs("n").alias("copies"), "row.*")


def rekeyed_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``source_id, target_id``: rows that both tables hold, but under different keys.

    Rows equal in all columns are matched first, one to one. What is left pairs up if all columns
    but the key agree: the smallest source key with the smallest target key of the same content, and
    so on, so no row is in two pairs. Pairs are found by rank, never by comparing all rows of a content.
    """
    _same_columns(source, target)
    others = [c for c in source.columns if c != key]
    sides = [table.select(F.col(key).alias("id"), row_digest(table, others).alias("content"), F.lit(sign).alias("n"))
             for table, sign in ((source, 1), (target, -1))]
    left = sides[0].unionByName(sides[1]).groupBy("content", "id").agg(F.sum("n").alias("n")).where("n != 0").checkpoint()
    both = left.groupBy("content").agg(F.min("n").alias("least"), F.max("n").alias("most")).where("least < 0 AND most > 0")
    left = left.join(both, "content", "left_semi").withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("n"))))

    def ranked(side: DataFrame, name: str) -> DataFrame:
        rows = rank_rows(side.select("content", "id", "copy"), ["content", "id", "copy"]).checkpoint()
        first = rows.groupBy("content").agg(F.min(RANK).alias("first"))
        return rows.join(first, "content").select("content", (F.col(RANK) - F.col("first")).alias("place"), F.col("id").alias(name))

    return ranked(left.where("n > 0"), "source_id").join(ranked(left.where("n < 0"), "target_id"), ["content", "place"]).select(
        "source_id", "target_id")
