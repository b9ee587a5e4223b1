"""Pack documents into sequences of fixed length with little padding.

The plan is made on the histogram of lengths, which has one count per length however many
documents there are. Patterns of a few length classes that together fill a sequence are
enumerated, and non-negative least squares finds how often to repeat each so that they use
up the histogram. Repeat counts are rounded down; what is left, and the room left in the
patterns, is packed best-fit, longest first. Documents then take their places by their rank
among those of equal length, so no task sees more than its own rows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import rank_within

# Length classes per sequence, and documents per pattern.
CLASSES = 128
PATTERN_DOCS = 3


@dataclass
class Run:
    """``count`` sequences from ``first`` on that are filled alike up to ``used`` tokens."""

    first: int
    count: int
    used: int = 0


def patterns(classes: int, docs: int) -> list[tuple[int, ...]]:
    """All ways to fill ``classes`` with up to ``docs`` parts, largest part first."""
    def parts(total: int, most: int, left: int) -> list[tuple[int, ...]]:
        if total == 0:
            return [()]
        if left == 0:
            return []
        return [(p, *rest) for p in range(min(total, most), 0, -1) if p * left >= total
                for rest in parts(total - p, p, left - 1)]

    return parts(classes, classes, docs)


def non_negative_fit(a: np.ndarray, b: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """x >= 0 that brings ``a @ x`` close to ``b`` in the least squares, by accelerated descent."""
    step = 1.0 / max(np.linalg.norm(a, 2) ** 2, 1e-12)
    x = ahead = np.zeros(a.shape[1])
    for k in range(rounds):
        new = np.maximum(ahead - step * (a.T @ (a @ ahead - b)), 0.0)
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


def packing_plan(histogram: dict[int, int], capacity: int, classes: int = CLASSES,
                 pattern_docs: int = PATTERN_DOCS) -> list[tuple[int, int, int, int, int]]:
    """``length, first_rank, count, first_sequence, offset`` of runs of equal-length documents.

    The document of rank ``first_rank + i`` lies in sequence ``first_sequence + i``.
    """
    left = {n: c for n, c in histogram.items() if c}
    taken: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[Run]] = defaultdict(list)
    opened = 0

    def put(length: int, run: Run, count: int) -> Run:
        """Add one document to each of the run's first ``count`` sequences; returns those."""
        if count < run.count:
            room[capacity - run.used].append(Run(run.first + count, run.count - count, run.used))
        plan.append((length, taken[length], count, run.first, run.used))
        taken[length] += count
        left[length] -= count
        return Run(run.first, count, run.used + length)

    width = -(-capacity // classes)
    of_class: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        of_class[-(-length // width)].append(length)
    shapes = patterns(classes, pattern_docs)
    a = np.zeros((classes + 1, len(shapes)))
    for k, shape in enumerate(shapes):
        np.add.at(a[:, k], list(shape), 1.0)
    wanted = np.array([sum(left[n] for n in of_class.get(c, ())) for c in range(classes + 1)], float)
    # Short documents find room anywhere, so their misfit weighs less.
    weight = np.sqrt(np.arange(classes + 1) / classes)[:, None]
    repeats = non_negative_fit(a * weight, wanted * weight[:, 0])
    for k in np.argsort(-repeats, kind="stable"):
        have = min((sum(left[n] for n in of_class[c]) // shapes[k].count(c) for c in set(shapes[k])), default=0)
        count = min(int(repeats[k]), have)
        if count < 1:
            continue
        runs, opened = [Run(opened, count)], opened + count
        for at, c in enumerate(shapes[k], 1):
            filled = []
            while runs:
                run = runs.pop()
                if at < len(shapes[k]):
                    length = next(n for n in of_class[c] if left[n])
                else:  # the last document may come from a longer class if it fits
                    length = next((n for n in range(capacity - run.used, 0, -1) if left.get(n)), None)
                if length is None:
                    filled.append(run)
                    continue
                part = min(run.count, left[length])
                if part < run.count:
                    runs.append(Run(run.first + part, run.count - part, run.used))
                    run = Run(run.first, part, run.used)
                filled.append(put(length, run, part))
            runs = filled
        for run in runs:
            room[capacity - run.used].append(run)

    for length in sorted(left, reverse=True):
        while left[length]:
            fit = min((r for r, runs in room.items() if r >= length and runs), default=None)
            if fit is None:
                count = -(-left[length] // (capacity // length))
                room[capacity].append(Run(opened, count))
                opened, fit = opened + count, capacity
            run = room[fit].pop()
            run = put(length, run, min(run.count, left[length]))
            room[capacity - run.used].append(run)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    Sequences are filled from offset 0 without gaps. ``pieces`` must be a stored table.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    runs = pieces.sparkSession.createDataFrame(
        plan, "length_ long, first_rank long, count_ long, first_sequence long, offset long")
    ranked = rank_within(pieces, "length", ("doc_id", "piece", "ids_crc32"), "rank_of_length")
    place = ((ranked["length"] == runs["length_"]) & (F.col("rank_of_length") >= F.col("first_rank"))
             & (F.col("rank_of_length") < F.col("first_rank") + F.col("count_")))
    # The plan has a few runs for each length up to the capacity, however many documents there are.
    return ranked.join(F.broadcast(runs), place).select(
        *pieces.columns, (F.col("first_sequence") + F.col("rank_of_length") - F.col("first_rank")).alias("sequence_id"),
        "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, doc_ids, ids``: the packed sequences themselves, from pieces with ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))
