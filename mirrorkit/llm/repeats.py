"""Find passages that occur more than once, by exact byte comparison.

Every window of ``length`` bytes names an anchor: the smallest hash among the short grams in it.
Equal windows name equal anchors, whatever text they stand in, so windows are grouped by anchor
and only anchors that occur again are looked at. Each group's text is then put in suffix order, and its
Burrows-Wheeler transform is searched breadth first: an interval of suffixes that start alike is
extended backwards by one character at a time, which yields common prefixes in increasing
length. The search stops at ``length``. What is still undivided then occurs more than once.

Equal stretches of text are merged, with their number, before they are grouped. A gram that very
many different texts share may still gather more text than one task should hold. The windows of
such an anchor are dealt out again by anchors of longer grams, until each group fits; a gram as
long as the window leaves equal windows only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import lasting_numbered, spread_join, stored

GRAM = 64
# Text that is put in suffix order at once, and the most that one anchor may gather.
SORT_BYTES = 250_000
ANCHOR_BYTES = 4_000_000
# Windows hashed at once, and windows in one stretch of text.
HASHED_WINDOWS = 1 << 21
STRETCH_WINDOWS = 4_096
# Stretches of text that a worker remembers having sent.
SENT_STRETCHES = 200_000


def gram_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each position."""
    table = np.random.default_rng(5).integers(0, 2 ** 64, 256, dtype=np.uint64)
    part, size, power = table[text], 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    h, done = None, 0
    while size <= gram:
        if gram & size:  # hashes of two neighbouring parts make that of both
            h = part if h is None else h[:len(text) - done - size + 1] * power + part[done:]
            done += size
        if 2 * size <= gram:
            part = part[:-size] * power + part[size:]
        size, power = 2 * size, power * power
    h = h ^ (h >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def least_within(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:size - width], h[width - size:]) if size < width else h


def anchor_runs(text: bytes, length: int, gram: int = GRAM) -> Iterator[tuple[int, int, int, bool]]:
    """``anchor, first, last, again``: runs of neighbouring windows with one anchor.

    ``again`` tells that the anchor's gram occurs more than once in the run, without which no
    window in it can equal another. Long runs, which only repetitive text has, are cut where the
    gram occurs, so that their parts are alike.
    """
    octets, width = np.frombuffer(text, np.uint8), length - gram + 1
    for at in range(0, len(text) - length + 1, HASHED_WINDOWS):
        h = gram_hashes(octets[at:at + HASHED_WINDOWS + length - 1], gram)
        least = least_within(h, width)
        starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        ends = np.append(starts[1:], len(least)) - 1
        anchors, near = least[starts], np.lib.stride_tricks.sliding_window_view(h, width)
        again = np.empty(len(starts), bool)
        for low in range(0, len(starts), 1024):
            lot = slice(low, low + 1024)
            first = starts[lot] + (near[starts[lot]] == anchors[lot, None]).argmax(axis=1)
            last = ends[lot] + width - 1 - (near[ends[lot], ::-1] == anchors[lot, None]).argmax(axis=1)
            again[lot] = first != last
        for anchor, first, last, more in zip(anchors.astype(np.int64).tolist(), starts.tolist(), ends.tolist(),
                                             again.tolist(), strict=True):
            if last - first >= STRETCH_WINDOWS:
                places = np.flatnonzero(h[first:last + 1].astype(np.int64) == anchor) + first
                while len(places) and last - first >= STRETCH_WINDOWS:
                    places = places[np.searchsorted(places, first + STRETCH_WINDOWS // 2):]
                    if len(places):
                        yield anchor, at + first, at + int(places[0]) - 1, more
                        first = int(places[0])
            yield anchor, at + first, at + last, more


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` ordered by the ``length`` bytes from each on, and its 8-byte words."""
    words, size = text.astype(np.uint64), 1
    while size < 8:
        words = words << np.uint64(8 * size) | np.append(words[size:], np.full(size, words[-1]))
        size *= 2
    key = words
    while True:
        order = np.argsort(key)
        changes = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(changes)
        if size >= length:
            return order, words
        step = min(size, length - size)
        key = rank << np.uint64(32) | np.append(rank[step:], np.zeros(min(step, len(rank)), np.uint64))[:len(rank)]
        size += step


def equal_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For each position a number that positions with the same next ``length`` bytes share.

    ``text`` holds UTF-8 texts, each followed by a byte 255. Windows that reach past the end of
    a text have numbers without meaning.
    """
    n = len(text)
    order, words = suffix_order(text, length)
    before = text[order - 1]  # the Burrows-Wheeler transform
    by_char = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)  # where the suffix that starts one character earlier lies
    extended[by_char] = np.arange(n)
    same = before[by_char[1:]] == before[by_char[:-1]]
    stretch = np.cumsum(np.diff(before, prepend=before[:1]) != 0)
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_char[:-1][same]] = by_char[1:][same]
    previous[by_char[1:][same]] = by_char[:-1][same]

    # Common prefixes below eight bytes are read off the words that the order began with.
    words = words[order]
    differ = words[1:] ^ words[:-1]
    divided = np.ones(n + 1, bool)
    divided[1:n] = differ != 0
    high = np.flatnonzero((differ > 0) & (differ < 256)) + 1
    bounds = np.flatnonzero(divided)
    low = bounds[np.searchsorted(bounds, high) - 1]
    for _ in range(8, length):
        if not len(low):
            break
        # All suffixes of most intervals are preceded by one character, which needs no search.
        alike = stretch[low] == stretch[high - 1]
        starts, ends = extended[low[alike]], extended[high[alike] - 1] + 1
        if not alike.all():
            low, high = low[~alike], high[~alike]
            sizes = high - low
            at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            starts = np.append(starts, np.sort(extended[at[previous[at] < np.repeat(low, sizes)]]))
            ends = np.append(ends, np.sort(extended[at[following[at] >= np.repeat(high, sizes)]]) + 1)
        new = ~divided[ends]
        divided[ends[new]] = True
        low, high = starts[new], ends[new]
    numbers = np.empty(n, np.int64)
    numbers[order] = np.cumsum(divided[:n])
    return numbers


def covered_ranges(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """``start, end`` of the stretches covered by windows at the given ascending starts."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    first, last = starts[np.append(0, cuts)], starts[np.append(cuts, len(starts)) - 1]
    return list(zip(first.tolist(), (last + length).tolist(), strict=True))


def _search(group: pd.DataFrame, length: int) -> Iterator[tuple[bytes, int, int]]:
    """``stretch, start, end`` of what occurs more than once in stretches with their ``copies``."""
    sizes = group["text"].map(len).to_numpy()
    numbers = equal_windows(np.frombuffer(b"".join(t + b"\xff" for t in group["text"]), np.uint8), length)
    begins = np.cumsum(sizes + 1) - sizes - 1
    windows = [numbers[at:at + n - length + 1] for at, n in zip(begins, sizes, strict=True)]
    copies = np.repeat(group["copies"].to_numpy(), sizes - length + 1)
    total = np.bincount(np.concatenate(windows), weights=copies)
    for stretch, found in zip(group["stretch"], windows, strict=True):
        for start, end in covered_ranges(np.flatnonzero(total[found] > 1), length):
            yield stretch, start, end


def whole_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor in parts of at least SORT_BYTES of text that hold all of an anchor."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        anchor = rows["anchor"].to_numpy()
        size = np.cumsum(rows["text"].map(len).to_numpy())
        low, done = 0, 0
        for cut in np.flatnonzero(anchor[1:] != anchor[:-1]) + 1:
            if size[cut - 1] - done >= SORT_BYTES:
                yield rows.iloc[low:cut]
                low, done = cut, size[cut - 1]
        rest = rows.iloc[low:]
    if rest is not None and len(rest):
        yield rest


def _searched(stretches: DataFrame, length: int) -> DataFrame:
    """Search the text of several anchors at once, never cutting through one."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_anchors(batches):
            yield pd.DataFrame(_search(part, length), columns=["stretch", "start", "end"])

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        search, "stretch binary, start int, end int")


def _repeated(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """``name, start, end``: where strings of ``length`` bytes occur again in binary texts with their ``copies``."""
    kind = texts.schema["name"].dataType.simpleString()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(name, copies, *run) for name, text, copies in zip(batch["name"], batch["text"], batch["copies"], strict=True)
                   for run in anchor_runs(text, length, gram)]
            yield pd.DataFrame(out, columns=["name", "copies", "anchor", "first", "last", "again"])

    named = stored(texts.mapInPandas(runs, f"name {kind}, copies long, anchor long, first int, last int, again boolean"), "anchors")
    twice = named.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("copies").alias("all"), F.max("again").alias("again"))
    twice = twice.where(F.col("again") | (F.col("all") > 1)).select("anchor", "n")
    places = spread_join(named.drop("again", "copies"), twice, "anchor", named.count()).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "anchor"))).alias("runs"))
    again = stored(texts.join(places, "name"), "texts_with_anchors")

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: set[bytes] = set()
        for batch in batches:
            out = []
            for name, text, copies, found in zip(*(batch[c] for c in ("name", "text", "copies", "runs")), strict=True):
                for run in found:
                    part = text[run["first"]:run["last"] + length]
                    stretch = hashlib.blake2b(part, digest_size=16).digest()
                    out.append((name, copies, run["first"], run["anchor"], stretch, None if stretch in sent else part))
                    sent.add(stretch)
            if len(sent) > SENT_STRETCHES:
                sent.clear()
            yield pd.DataFrame(out, columns=["name", "copies", "first", "anchor", "stretch", "text"])

    cut = again.mapInPandas(stretches, f"name {kind}, copies long, first int, anchor long, stretch binary, text binary")
    distinct = stored(cut.groupBy("anchor", "stretch").agg(
        F.max("text").alias("text"), F.sum("copies").alias("copies"), F.count("*").alias("n")), "stretches")
    sizes = distinct.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("gathered"), F.count("*").alias("n"))
    large = stored(sizes.where((F.col("gathered") > ANCHOR_BYTES) & (F.col("n") > 1)).select("anchor"), "large_anchors")
    if gram == length or large.isEmpty():
        found = _searched(distinct, length)
    else:
        small = _searched(distinct.join(large, "anchor", "left_anti"), length)
        rest = distinct.join(large, "anchor", "left_semi").select(F.col("stretch").alias("name"), "text", "copies")
        found = small.unionByName(_repeated(rest, length, length - (length - gram) // 4).withColumnRenamed("name", "stretch"))
    counted = stored(found.join(distinct.select("stretch", "n"), "stretch"), "repeated_stretches")
    rows = distinct.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return spread_join(cut.select("name", "first", "stretch"), counted, "stretch", rows).select(
        "name", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))


def find_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """``row_no, start, end``: stretches of UTF-8 bytes covered by repeated strings of ``length`` bytes.

    A string is repeated if it starts anywhere else too, in the same document or another. One
    document may have overlapping stretches. Null texts are empty and texts may have any length;
    ``length`` is at least GRAM.
    """
    texts = lasting_numbered(docs).select(F.col("row_no").alias("name"), F.col(f"doc.{text_col}").cast("binary").alias("text"),
                                          F.lit(1).cast("long").alias("copies"))
    return _repeated(texts.where(F.octet_length("text") >= length), length, GRAM).withColumnRenamed("name", "row_no")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_no, doc_id, n_bytes, spans, kept`` for every input row.

    ``spans`` are the removed runs of bytes, as ``start, end``; ``kept`` is what remains of the
    text. All copies of a repeated passage go, as each repeats the others.
    """
    numbered = lasting_numbered(docs.select(id_col, text_col))
    spans = stored(find_repeats(numbered, length, text_col).groupBy("row_no").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")), "repeats")

    @F.pandas_udf("spans array<struct<start:int,end:int>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, founds in batches:
            out = []
            for text, found in zip(texts, founds, strict=True):
                text, merged = text.encode(), []
                for span in found if found is not None else ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                ends = [0, *(m["end"] for m in merged)]
                starts = [*(m["start"] for m in merged), len(text)]
                out.append((merged, b"".join(text[a:b] for a, b in zip(ends, starts, strict=True))))
            yield pd.DataFrame(out, columns=["spans", "kept"])

    rows = numbered.select("row_no", F.col(f"doc.{id_col}").alias("doc_id"),
                           F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).alias("text"))
    joined = rows.join(spans, "row_no", "left").withColumn("cut", cut("text", "found"))
    return joined.select("row_no", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.spans", "cut.kept")
