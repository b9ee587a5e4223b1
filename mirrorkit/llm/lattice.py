"""Near-duplicate vectors by hashing random projections to points of the E8 lattice.

A projection of unit vectors to eight dimensions is rounded to the nearest point of E8, the
densest packing there. A cell joins the points of one or more such projections. A vector lies in
its own cell of each table and also probes, for each projection, the neighbouring cell that it is closest
to. The more vectors there are, or the closer they lie together, the more projections a cell
joins, so the number of vectors that meet in it stays level. More tables make up for what finer
cells miss. Vectors that meet are compared by cosine in blocks, so a cell that holds a large group
is split over tasks. Equal vectors are merged first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.links import components
from mirrorkit.llm.rows import stored

DIMENSIONS = 8
# Lattice spacings per unit of a projected vector.
SCALE = 0.6
# Tables by the number of projections that a cell joins: 1, 2, 3 or 4. With so many, two vectors
# with a cosine of 0.98 miss each other in about three of 1,000 cases, and closer ones less often.
TABLES = (4, 7, 12, 19)
# Vectors that a vector should meet on average; beyond that, finer cells are tried.
MEETINGS = 100
SEED = 11
# Vectors of a cell that one task compares with as many others.
BLOCK = 1_000


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a point to its neighbours."""
    whole = []
    for i, j in combinations(range(DIMENSIONS), 2):
        for a, b in product((-1, 1), repeat=2):
            v = np.zeros(DIMENSIONS)
            v[i], v[j] = a, b
            whole.append(v)
    halves = [np.array(s) / 2 for s in product((-1, 1), repeat=DIMENSIONS) if np.prod(s) > 0]
    return np.array(whole + halves)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: whole coordinates of even sum, or those shifted by a half each."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(units: np.ndarray, joined: int) -> np.ndarray:
    """Cell numbers per vector, table and probe; probe 0 is the vector's own cell.

    A cell's number is a sum with one term for each of its ``joined`` projections.
    """
    rng = np.random.default_rng(SEED)
    steps = lattice_neighbours()
    out = np.empty((len(units), TABLES[joined - 1], joined + 1), np.int64)
    for t in range(out.shape[1]):
        terms = np.empty((2, joined, len(units)), np.int64)
        for k in range(joined):
            x = units @ rng.standard_normal((units.shape[1], DIMENSIONS)) * SCALE
            mix = rng.integers(1, 2 ** 62, DIMENSIONS, dtype=np.int64) | 1
            own = nearest_point(x)
            next_to = own + steps[((x - own) @ steps.T).argmax(axis=1)]
            terms[:, k] = [((2 * points).astype(np.int64) * mix).sum(axis=1) for points in (own, next_to)]
        out[:, t, 0] = terms[0].sum(axis=0)
        out[:, t, 1:] = (out[:, t, :1].T - terms[0] + terms[1]).T
    return out


def group_near_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                       vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every input row.

    Vectors of one label are linked when their cosine is at least ``min_cosine``. Vectors with a
    null label or of another length, and null, empty, zero or non-finite ones link with nothing.
    ``component_id`` is the smallest id reachable by links; ``n_links`` counts direct ones.
    Rows that repeat an id are linked like any others.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.col(label_col).cast("long").alias("label"))
    good = (F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
            & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("v", F.when(good, F.col("v")))
    same = ["label", "v"]
    distinct = stored(rows.where("v is not null").groupBy(*same).agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")

    met = _meeting(distinct)
    links = _compared(met, distinct, min_cosine, _roots, "node long, root long")
    roots = stored(components(links, "node", "root"), "vector_groups")

    # Links run inside groups only, so comparing each group in full counts them all.
    sizes = roots.groupBy("root").agg(F.count("*").alias("here"))
    inside = roots.join(sizes, "root").select(F.col("root").alias("place"), "here", "node")
    counts = _compared(inside, distinct, min_cosine, _counts, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    known = distinct.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(names, "root").select(
        F.col("label").alias("label_"), F.col("v").alias("v_"), "component_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.join(known, (rows["label"] == known["label_"]) & (rows["v"] == known["v_"]), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _meeting(vectors: DataFrame) -> DataFrame:
    """``place, here, node``: the cells in which vectors meet, ``here`` of them in each."""
    key, count = ["label", "size", "slot", "cell"], max(vectors.count(), 1)
    joined, best, load = min(max(1, math.ceil(math.log(count, 1000))), len(TABLES)), None, math.inf
    while joined <= len(TABLES):
        placed = stored(vectors.select("label", "v", "node").mapInPandas(
            partial(_place, joined=joined), "label long, size int, slot int, cell long, own boolean, node long"), "lattice_cells")
        shared = stored(placed.groupBy(*key).agg(F.count("*").alias("here"), F.max("own").alias("owned"))
                        .where("here > 1 and owned"), "shared_cells")
        now = (shared.agg(F.sum(F.col("here").cast("double") * F.col("here"))).first()[0] or 0.0) / count
        if now > load / 2:
            break  # large groups of near copies fill any cell
        best, load, joined = placed.join(shared, key), now, joined + 1
        if load <= MEETINGS:
            break
    return best.select(F.xxhash64(*key).alias("place"), "here", "node")


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to length 1; scaling by the largest part first avoids overflow."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(batches: Iterator[pd.DataFrame], joined: int) -> Iterator[pd.DataFrame]:
    """One row per vector, table and probed cell."""
    for batch in batches:
        for size, part in batch.groupby(batch["v"].map(len)):
            found = cells(_units(part["v"]), joined)
            n, tables, probes = found.shape
            yield pd.DataFrame({
                "label": np.repeat(part["label"].to_numpy(), tables * probes), "size": size,
                "slot": np.tile(np.repeat(np.arange(tables), probes), n), "cell": found.ravel(),
                "own": np.tile(np.arange(probes) == 0, n * tables),
                "node": np.repeat(part["node"].to_numpy(), tables * probes)})


def _compared(members: DataFrame, vectors: DataFrame, min_cosine: float, summary, schema: str) -> DataFrame:
    """Compare the vectors at each ``place`` and summarise which are close.

    A place with ``here`` vectors is cut into blocks of about BLOCK; every two blocks meet in
    one comparison, which a task makes with one matrix product.
    """
    blocks = F.ceil(F.col("here") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.select("place", "node", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    key = ["place", "low", "high"]
    dealt = dealt.select("place", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "node")
    held = dealt.join(vectors.select("node", "label", "v", "copies"), "node")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, rows = [], 0
        for group in in_groups(batches, key):
            if len(group) > 1:
                units = _units(group["v"])
                near = units @ units.T >= min_cosine
                np.fill_diagonal(near, False)
                side = group["mine"].to_numpy()
                if group["low"].iat[0] != group["high"].iat[0]:
                    near &= side[:, None] != side
                out.append(summary(group, near))
                rows += len(out[-1])
            if rows > 10_000:
                yield pd.concat(out)
                out, rows = [], 0
        if out:
            yield pd.concat(out)

    return held.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, schema)


def _roots(group: pd.DataFrame, near: np.ndarray) -> pd.DataFrame:
    """Each linked vector with the first vector of its group that links lead to."""
    linked = near.any(axis=1)
    near, nodes = near[linked][:, linked], group["node"].to_numpy()[linked]
    root = np.arange(len(nodes))
    while len(nodes):
        least = np.minimum(root, np.where(near, root, len(nodes)).min(axis=1))
        if (least == root).all():
            break
        root = least
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def _counts(group: pd.DataFrame, near: np.ndarray) -> pd.DataFrame:
    """How many rows each vector links to; a vector stands for all its copies."""
    return pd.DataFrame({"node": group["node"], "n": near @ group["copies"].to_numpy()})


def in_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of equal ``key`` in batches sorted by it."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            part = batch.iloc[low:high]
            if rest and (rest[-1][key].iloc[-1].to_numpy() != values[low]).any():
                yield pd.concat(rest)
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest)
