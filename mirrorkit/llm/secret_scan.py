"""Find secrets in texts: known forms by pattern, others by how random their letters are.

Two Markov models tell how likely each character follows another: one for random strings and
one for ordinary words and identifiers. They are trained from a labelled sample, in which the
values that the patterns find are random and all other long words are ordinary. A run inside a
long word is a secret when the random model explains it clearly better.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import numbered

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX, MIN_WORD = 12, 18, 16, 16
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"
WORD = re.compile(r"[0-9A-Za-z+/_=-]{16,}")
CODE = np.zeros(128, np.int64)
CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
# Mean log-likelihood ratio per character from which a run counts as random.
THRESHOLD = 1.0
SEPARATORS = "+/_=-"
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
# Runs without a digit are mostly names, so their ratio must be higher by this. Digits alone are numbers.
LETTERS = re.compile(r"[^0-9]*[A-Za-z][^0-9]*\Z")
LETTERS_MORE = 0.5
# Steps from each character that what is expected of it weighs as much as.
PRIOR_STEPS = 50
# Documents from which the models are trained, at most about.
SAMPLE_DOCUMENTS = 5_000

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """``start, end, kind`` of the known forms, leftmost and not overlapping within a kind."""
    lower = text.lower()
    found = []
    if any(hint in lower for hint in ASSIGN_HINTS) or not text.isascii():
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    for word in WORD.finditer(text):
        for kind, pattern, least in (("access", ACCESS, MIN_ACCESS), ("hex", HEX, MIN_HEX)):
            found += [(word.start() + m.start(), word.start() + m.end(), kind)
                      for m in pattern.finditer(word[0]) if m.end() - m.start() >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _steps(word: str) -> np.ndarray:
    """Each character and its successor as one number."""
    codes = CODE[np.frombuffer(word.encode("ascii"), np.uint8)]
    return codes[:-1] * len(ALPHABET) + codes[1:]


def labelled_words(text: str) -> Iterator[tuple[bool, str]]:
    """Long words of a text, true for those inside a known secret."""
    spans = known_spans(text)
    for word in WORD.finditer(text):
        yield any(start < word.end() and word.start() < end for start, end, _ in spans), word[0]


def train_models(docs: DataFrame, text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratio of each step between characters, random against ordinary.

    Trained on about ``sample_documents`` documents, picked by a hash of their text; copies count once. What a
    sample rarely shows is filled in: after any character, random strings go on with any
    other alike, and ordinary words with the characters that they use most.
    """
    size = len(ALPHABET)
    total = docs.count()
    share = min(1.0, sample_documents / max(total, 1))
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000)).select(text.alias("text")).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps: Counter = Counter()
        for batch in batches:
            for t in batch["text"]:
                for random, word in labelled_words(t):
                    steps.update((random, int(s)) for s in _steps(word))
        yield pd.DataFrame([(*k, n) for k, n in steps.items()], columns=["random", "step", "n"])

    counts = np.zeros((2, size, size))
    # At most two rows for each pair of characters of the alphabet.
    rows = sample.mapInPandas(count, "random boolean, step int, n long").groupBy("random", "step").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        counts[int(row["random"]), row["step"] // size, row["step"] % size] += row["n"]
    usual = counts[0].sum(axis=0) + 1
    expected = np.stack([usual / usual.sum(), np.full(size, 1 / size)])[:, None]
    logs = np.log((counts + PRIOR_STEPS * expected) / (counts.sum(axis=2, keepdims=True) + PRIOR_STEPS))
    return (logs[1] - logs[0]).ravel()


def _whole_parts(text: str, start: int, low: int, high: int, end: int) -> tuple[int, int]:
    """The run from ``low`` to ``high`` with parts between separators taken whole, or left out if mostly outside."""
    before = max(start, *(text.rfind(c, start, low) + 1 for c in SEPARATORS))
    after = min([end, *(at for c in SEPARATORS if (at := text.find(c, high, end)) >= 0)])
    inside = [at for at in range(low, high) if text[at] in SEPARATORS]
    first = inside[0] + 1 if inside and inside[0] + 1 - low < low - before else before
    last = inside[-1] if inside and high - inside[-1] < after - high else after
    low, high = (first, last) if last - first >= MIN_VALUE else (before, after)
    return high - len(text[low:high].lstrip(SEPARATORS)), high


def _random_runs(text: str, start: int, end: int, ratios: np.ndarray, threshold: float, form: re.Pattern) -> Iterator[tuple[int, int]]:
    """``start, end`` of runs of ``form`` whose mean ratio exceeds ``threshold``, in whole parts."""
    least, open_ = MIN_WORD - 1, [(start, end)]
    while open_:
        start, end = open_.pop()
        if end - start < MIN_WORD:
            continue
        sums = np.append(0.0, np.cumsum(ratios[_steps(text[start:end])] - threshold))
        gains = sums[least:] - np.minimum.accumulate(sums[:-least])
        best = int(gains.argmax())
        if gains[best] <= 0:
            continue
        low, high = start + int(sums[:best + 1].argmin()), start + best + least + 1
        low, high = _whole_parts(text, start, low, high, end)
        if form.match(text[low:high]):
            yield low, high
        open_ += [(start, low), (high, end)]


def _uncovered(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """``start, end`` of what ``spans`` leave of a stretch."""
    for low, high, _ in sorted(spans):
        if low < end and start < high:
            yield start, low
            start = high
    yield start, end


def secret_spans(text: str, ratios: np.ndarray, threshold: float = THRESHOLD) -> list[Span]:
    """``start, end, kind`` of known forms and of runs in long words that look random, by start."""
    spans = known_spans(text)
    for word in WORD.finditer(text):
        for least, form in ((threshold, MIXED), (threshold + LETTERS_MORE, LETTERS)):
            for low, high in list(_uncovered(*word.span(), spans)):
                spans += [(*run, "random") for run in _random_runs(text, low, high, ratios, least, form)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str, ratios: np.ndarray, mask: str) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by ``mask``."""
    out, at = [], 0
    for start, end, _ in secret_spans(text, ratios):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """``row_no, doc_id, spans`` for every input row; spans are ``start, end, kind`` in code points.

    Known forms are always reported. Runs of long words outside them are reported as ``random``
    when their mean ratio per step exceeds ``threshold``. A null text has no spans.
    """
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in secret_spans(t or "", ratios, threshold)] for t in texts], dtype=object)

    return numbered(docs).select("row_no", F.col(f"doc.{id_col}").alias("doc_id"), of_texts(F.col(f"doc.{text_col}")).alias("spans"))


def redact(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; texts without one stay as they are."""
    @F.pandas_udf("string")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: masked(t, ratios, mask), na_action="ignore")

    return docs.withColumn(text_col, of_texts(F.col(text_col)))
