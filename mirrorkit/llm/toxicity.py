"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of word stems that mark toxic texts is learned from labelled documents. Each text is
then described by how densely it uses the lexicon, how near to a second-person word, how much
it shouts in capitals and punctuation, and how often letters are obfuscated. Gradient-boosted
trees turn the features into a score, and an isotonic fit on rows the trees did not see makes
the score a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.rows import numbered, stored

STEM = 5
LEXICON_STEMS = 200
# Labelled texts that must hold a stem before it can enter the lexicon.
MIN_TEXTS = 4
# Labelled rows that the lexicon and the trees are fitted on, at most about.
TRAINING_ROWS = 20_000
# Common insults, which count from the start; labelled texts add others and set their weights.
INSULTS = ("clown", "creep", "disgusting", "dumb", "fool", "idiot", "jerk", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "ugly", "worthless")
INSULT_ODDS = 4.0
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch sie tu te toi ton ta vous votre "
                          "tú ti usted ustedes vosotros".split())
# How near a second-person word stands, in words.
NEAR = 5
WORD = re.compile(r"[^\W\d_]+")
# A letter, then digits or signs that stand for letters, then a letter.
OBFUSCATED = re.compile(r"(?=[A-Za-z0-9@$!*]*[0-9@$!*])[A-Za-z][A-Za-z0-9@$!*]*[A-Za-z]")
PLAIN = str.maketrans("013457@$!*", "oleastasi ")
FEATURES = ("hits", "density", "weight_density", "distinct", "most", "near_person", "person_density",
            "capitals", "punctuation", "exclamation", "obfuscated", "obfuscated_hits", "log_words")


def stems(text: str) -> list[str]:
    """The first letters of each word, in lower case."""
    return [w[:STEM] for w in WORD.findall(text.lower())]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the stems that most mark toxic texts; ``labelled`` has ``text, toxic``.

    At most ``LEXICON_STEMS`` stems are learned, so the lexicon does not grow with the corpus.
    """
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(stem, toxic) for text, toxic in zip(batch["text"], batch["toxic"], strict=True)
                    for stem in set(stems(text))]
            yield pd.DataFrame(rows, columns=["stem", "toxic"])

    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    texts = labelled.select("text", "toxic").mapInPandas(distinct, "stem string, toxic int").groupBy("stem").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1.0)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1.0))
    best = texts.where(F.col("t") >= MIN_TEXTS).withColumn("odds", odds).where(F.col("odds") > log(8))
    learned = {r["stem"]: r["odds"] for r in best.orderBy(F.desc(F.col("odds") * F.log1p("t")), "stem").limit(LEXICON_STEMS).collect()}
    return {w[:STEM]: INSULT_ODDS for w in INSULTS} | learned


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one text; an empty text has zeros."""
    words = WORD.findall(text)
    n, chars = max(len(words), 1), max(len(text), 1)
    low = [w.lower() for w in words]
    hits = [i for i, w in enumerate(low) if w[:STEM] in lexicon]
    weights = [lexicon[low[i][:STEM]] for i in hits]
    persons = [i for i, w in enumerate(low) if w in SECOND_PERSON]
    person_at = np.array(persons or [-10 ** 9])
    near = sum(int(np.abs(person_at - i).min() <= NEAR) for i in hits)
    odd = OBFUSCATED.findall(text) if not text.isalpha() else []
    odd_hits = sum(w.lower().translate(PLAIN).replace(" ", "")[:STEM] in lexicon for w in odd)
    letters = sum(map(len, words))
    return [len(hits), len(hits) / n, sum(weights) / n, len({low[i][:STEM] for i in hits}), max(weights, default=0.0),
            near, len(persons) / n, sum(w.isupper() for w in words) / n, (chars - letters - text.count(" ")) / chars,
            text.count("!") / chars, len(odd) / n, odd_hits, log(1 + len(words))]


def features(docs: DataFrame, lexicon: dict[str, float], id_col: str, text_col: str) -> DataFrame:
    """``row_no, doc_id, values`` for every input row."""
    @F.pandas_udf("array<double>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t or "", lexicon) for t in texts], dtype=object)

    return numbered(docs).select("row_no", F.col(f"doc.{id_col}").alias("doc_id"), of_texts(F.col(f"doc.{text_col}")).alias("values"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``row_no, doc_id, score`` for every input row: the chance, from 0 to 1, that it is toxic.

    ``labels`` has one row per labelled document with the id and ``toxic`` (1 or 0); rows with
    nulls are left out. About ``training_rows`` of them, picked by a hash of the id, are fitted
    on: four fifths train the trees, the rest the calibration. Null texts count as empty. If the
    labels are all alike, every text gets their mean, or 0 without labels.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, training_rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("training"), id_col), F.lit(1_000_000))
    sample = known.where(draw < int(share * 1_000_000))
    texts = numbered(docs).select(F.col(f"doc.{id_col}"), F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).alias("text"))
    # The sample is bounded by training_rows, so it can be sent to every task.
    labelled = stored(texts.join(F.broadcast(sample), id_col).select(id_col, "text", "toxic"), "labelled_texts")
    lexicon = learn_lexicon(labelled)
    rows = features(docs, lexicon, id_col, text_col)
    means = labelled.agg(F.min("toxic"), F.max("toxic")).first()
    if means[0] == means[1]:
        return rows.select("row_no", "doc_id", F.lit(float(means[0] or 0)).alias("score"))

    fitted = features(labelled, lexicon, id_col, "text").join(
        F.broadcast(sample.select(F.col(id_col).alias("doc_id"), F.col("toxic").cast("double").alias("label"))), "doc_id")
    fitted = stored(fitted.select("doc_id", "values", "label"), "labelled_features").withColumn(
        "features", array_to_vector("values"))
    held = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(fitted.where(~held))

    def raw(described: DataFrame) -> DataFrame:
        return trees.transform(described).withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(fitted.where(held)).select("raw", "label"))
    scored = calibration.transform(raw(rows.withColumn("features", array_to_vector("values"))).select("row_no", "doc_id", "raw"))
    return scored.select("row_no", "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
