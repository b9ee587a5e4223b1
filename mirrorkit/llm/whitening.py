"""Whiten embedding vectors: project them on their principal directions, each with variance 1.

Entries are rounded down to whole steps first, so sums and deviations are exact. Each task
reduces its centred rows to a triangular factor by QR, batch after batch; factors are stacked
and reduced again until one is left, which has one row per dimension however many vectors there
are. ``bidiagonal`` finds the directions in it. The directions are then a constant of the last pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.bidiagonal import principal_directions
from mirrorkit.llm.rows import stored

# Triangular factors that one task stacks and reduces to one.
FACTORS = 64
LONGEST = 2 ** 63 - 1


def whole(x: np.ndarray, times: int) -> np.ndarray:
    """``x`` if its entries times ``times`` fit 64 bits, else the same numbers without such a limit."""
    most = max(int(x.max(initial=0)), -int(x.min(initial=0)))
    return x if most * times < LONGEST else x.astype(object)


def deviations(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * x - sums``, exactly: the deviation of each vector from the mean, times ``count``."""
    return whole(x, 2 * count) * count - sums


def stacked(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(vectors.to_numpy())


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each dimension."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = 0, 0
        for batch in batches:
            if len(batch):
                x = stacked(batch["x"])
                total, count = total + whole(x, len(x)).sum(axis=0).astype(object), count + len(x)
        if count:
            yield pd.DataFrame({"place": range(len(total)), "total": [str(t) for t in total], "count": count})

    added = fit.mapInPandas(add, "place int, total string, count long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")), F.sum("count")).orderBy("place").collect()
    sums = np.array([int(total) for _, total, _ in added], object)
    small = all(abs(s) < LONGEST // 2 for s in sums)
    return (added[0][2] if added else 0), (sums.astype(np.int64) if small else sums)


def triangular_factor(rows: DataFrame, column: str, dimensions: int) -> np.ndarray:
    """R of the QR factorisation of all ``rows``, whose ``column`` holds vectors of ``dimensions`` doubles."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, dimensions))
        for batch in batches:
            if len(batch):
                factor = np.linalg.qr(np.vstack([factor, stacked(batch[column])]), mode="r")
        if len(factor):
            yield pd.DataFrame({column: list(factor)})

    while True:
        # R-rows may be dealt anyhow: the scatter of all rows is the sum over any split of them.
        rows = stored(rows.select(column).mapInPandas(reduce, f"{column} array<double>"), "triangular_factors")
        left = rows.count()
        if left <= FACTORS * dimensions:
            break
        rows = rows.repartition(-(-left // (FACTORS * dimensions)))
    factor = np.array([r[0] for r in rows.collect()]).reshape(-1, dimensions)
    return np.linalg.qr(np.vstack([factor, np.zeros((dimensions, dimensions))]), mode="r")


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per row and component.

    An entry c counts as ``floor(steps * c)``. Rows whose vector is null or empty, or holds a null
    or non-finite entry, are left out; so are vectors of another length than most have. The
    directions are fitted to each distinct vector once (``n`` of them, divisor n) and numbered from 1
    by falling variance. Directions without variance have no rows: one distinct vector gives none.

    ``deviation`` is the sum of squares of ``n * x - sum``, null if that passes 64 bits.
    ``explained`` is the direction's share of all variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity at most. Repeated rows and ids stay.
    """
    v = F.col(vector_col).cast("array<double>")
    good = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("v") > 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), v.alias("v")).where(good).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))
    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    dimensions = common["length"] if common else 0
    fit, rows = fit.where(F.size("x") == dimensions), rows.where(F.size("x") == dimensions)
    count, sums = _sums(fit)

    def centre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"x": list(deviations(stacked(batch["x"]), count, sums).astype(float) / count)})

    centred = fit.mapInPandas(centre, "x array<double>")
    factor = triangular_factor(centred, "x", dimensions) if count else np.zeros((0, 0))
    values, directions, total = principal_directions(factor, components)
    variances = values / max(count, 1)
    scaled = directions / np.sqrt(variances)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            off = deviations(stacked(batch["x"]), count, sums)
            exact = whole(off, int(np.abs(off).max()) * dimensions)
            squares = [int(s) if s <= LONGEST else None for s in (exact * exact).sum(axis=1)]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(squares, "Int64"),
                                "white": list(off.astype(float) / count @ scaled)})

    def projected(some: DataFrame) -> DataFrame:
        return some.mapInPandas(project, "vec_id string, deviation long, white array<double>")

    kept = range(len(values))
    error = 0.0
    if len(values):
        white = projected(fit.select(F.lit("").alias("vec_id"), "x"))
        pairs = list(combinations_with_replacement(kept, 2))
        found = white.select(*[F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    shares = F.array(*[F.lit(float(value / total)) for value in values]).cast("array<double>")
    # Ids travel as text, which keeps large ones exact beside nulls.
    found = projected(rows.select(F.col("vec_id").cast("string"), "x"))
    return found.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("vec_id").cast(vectors.schema[id_col].dataType), (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
