"""License scans by word pairs that vote for the place where a license template would begin.

The hash of every pair of neighbouring words in a document is joined to the places where the
license templates hold the same pair. A match votes for a diagonal: its place in the document
less its place in the template. A phrase that is quoted word for word gathers all its votes on one
diagonal. Words that were inserted or left out spread a template over neighbouring diagonals, so
each diagonal is merged with those shortly after it. Where the merged votes suffice, the span is
verified: enough pairs must follow in the template's own order, each counted once. Only the
template table, a constant of this module, is broadcast; all else is one pass over the texts and one
shuffle by document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorkit.llm.rows import numbered

# Phrases that count wherever they stand word for word, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
# Opening sentences of widespread licenses, found with small changes too, by label.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0 the license you may not use this file "
              "except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
    "cc": "this work is licensed under a creative commons attribution license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software "
           "and associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}
# Later paragraphs of the same licenses and their notices, each found by itself.
LATER_PARTS = {
    "apache": [
        "you may obtain a copy of the license at http www apache org licenses license 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
        "see the license for the specific language governing permissions and limitations under the license",
    ],
    "bsd": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed",
        "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special "
        "exemplary or consequential damages including but not limited to procurement of substitute goods or services "
        "loss of use data or profits or business interruption however caused and on any theory of liability whether in "
        "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this "
        "software even if advised of the possibility of such damage",
    ],
    "cc": ["to view a copy of this license visit http creativecommons org licenses"],
    "mit": [
        "to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software",
        "the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether "
        "in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
        "other dealings in the software",
    ],
    "mpl": ["if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0"],
}
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Diagonals that are merged lie within a quarter of the template's length, or this many.
SLACK = 4
# Share of a template's word pairs that a changed copy must still hold.
MIN_COVERAGE = 0.6
HEADER = -1


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z. Two other letters have lower-case forms with a-z in them and stay."""
    odd = F.contains(text, F.lit("K")) | F.contains(text, F.lit("İ"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(odd, F.translate(text, upper, upper.lower())).otherwise(F.lower(text))


def template_pairs(spark: SparkSession, phrases: Mapping[str, str], templates: Mapping[str, str],
                   later: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per pair of neighbouring words of each phrase and template, keyed by hash.

    One more row, without words, meets the header row of every document.
    """
    rows = [(0, "", HEADER, None, None, True, 1)]
    parts = [(label, text) for label, texts in later.items() for text in texts]
    for exact, texts in ((True, phrases.items()), (False, [*templates.items(), *parts])):
        for label, text in sorted(texts):
            words, template = text.split(), rows[-1][0] + 1
            rows += [(template, label, at, *pair, exact, len(words) - 1)
                     for at, pair in enumerate(zip(words, words[1:], strict=False))]
    pairs = spark.createDataFrame(rows, "template int, label string, at int, t1 string, t2 string, exact boolean, pairs int")
    return pairs.withColumn("pair", F.xxhash64("t1", "t2"))


def _in_order(near: Column) -> Column:
    """The most matches of which each lies further on in the text and in the template than the one before."""
    def longer(ends: Column, hit: Column) -> Column:
        # ends[k]: the earliest template place at which k + 1 matches in order can end.
        at = -hit["back"]
        below = F.filter(ends, lambda end: end < at)
        return F.concat(below, F.array(at), F.slice(ends, F.size(below) + 2, F.size(ends) + 1))

    return F.aggregate(near, F.array().cast("array<int>"), longer, F.size)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  later: Mapping[str, Sequence[str]] = LATER_PARTS) -> DataFrame:
    """One row per input row: word count, places of phrases, labels found and a score.

    Words are runs of digits, a-z after lower-casing A-Z, and characters beyond ASCII; a null
    text has none. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    phrases (two words or more) stand; places may overlap. ``labels`` adds the templates of
    which a span holds at least ``MIN_COVERAGE`` in order; ``score`` is the best coverage, 1 for a phrase.
    """
    spark = docs.sparkSession
    parts = F.split(ascii_lower(F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))), NOT_WORD)
    texts = numbered(docs).select("row_no", F.col(f"doc.{id_col}").alias("id"), parts.alias("w"))
    # A separator at either end of the text leaves an empty part there.
    led = (F.get("w", F.lit(0)) == "").cast("int")
    ended = ((F.size("w") > 1) & (F.get("w", F.size("w") - 1) == "")).cast("int")
    texts = texts.select("*", led.alias("led"), (F.size("w") - led - ended).alias("n_words"))
    each = texts.select("*", F.explode(F.sequence(F.lit(HEADER), F.greatest(F.size("w") - 2, F.lit(HEADER)))).alias("i"))
    w1 = F.when(F.col("i") >= 0, F.get("w", F.col("i")))
    w2 = F.when(F.col("i") >= 0, F.get("w", F.col("i") + 1))
    each = each.select("row_no", "id", "n_words", "led", "i", w1.alias("w1"), w2.alias("w2"))
    marks = F.broadcast(template_pairs(spark, phrases, templates, later))
    hits = each.join(marks, (F.xxhash64("w1", "w2") == marks["pair"])
                     & F.col("w1").eqNullSafe(F.col("t1")) & F.col("w2").eqNullSafe(F.col("t2")))
    # One document's matches meet in one place, where they are counted by diagonal.
    of_template = ["row_no", "id", "n_words", "led", "template", "label", "exact", "pairs"]
    diagonals = hits.repartition("row_no").groupBy(*of_template, (F.col("i") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.collect_list(F.struct("i", (-F.col("at")).alias("back"))).alias("matches"))
    # Slack within which the diagonals of one copy lie; phrases allow none.
    slack = F.when(F.col("exact"), 0).otherwise(F.greatest(F.lit(SLACK), F.floor(F.col("pairs") / 4))).cast("int")
    longest = max([len(text.split()) for text in (*phrases.values(), *templates.values(), *sum(map(list, later.values()), []))], default=0)
    ahead = Window.partitionBy("row_no", "template").orderBy("diagonal").rangeBetween(0, max(SLACK, longest // 4))
    spans = diagonals.withColumn("slack", slack).withColumn("merged", F.flatten(F.collect_list("matches").over(ahead)))
    spans = spans.withColumn("merged", F.filter("merged", lambda m: m["i"] + m["back"] <= F.col("diagonal") + F.col("slack")))
    # Of pairs at one place only one counts, so the later ones of the template come first.
    enough = F.size("merged") >= F.col("pairs") * MIN_COVERAGE
    verified = F.when(enough, _in_order(F.array_sort("merged")) / F.col("pairs")).otherwise(0.0)
    spans = spans.withColumn("coverage", F.when(F.col("exact"), (F.col("votes") == F.col("pairs")).cast("double")).otherwise(verified))
    spans = spans.withColumn("start", F.col("diagonal") - F.col("led"))
    found = F.col("label") != ""
    base = found & F.col("exact") & (F.col("coverage") == 1)
    any_label = base | (found & (F.col("coverage") >= MIN_COVERAGE))

    def names(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy("row_no").agg(
        F.first("id").alias("doc_id"), F.first("n_words").cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(any_label).alias("labels"),
        F.coalesce(F.max(F.when(any_label, F.col("coverage"))), F.lit(0.0)).alias("score")).drop("row_no")
