"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams of a language in order of frequency.
A document is compared with it by the out-of-place distance: how far each of
the document's own most frequent n-grams lies from its place in the profile.
The closest language wins.  Profiles are learnt from labelled documents: each
task counts the n-grams of its own, and Spark adds the counts up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.sources.tables import read_table

#: N-grams in a profile, and of a document that are compared with it.
PROFILE = 400
#: Language of a text without letters.
UNKNOWN = "und"
#: One document in so many is held out from learning.
FOLDS = 5
#: Letters whose n-grams are counted at once.
PIECE = 1_000_000

BLANK = ord(" ")


@cache
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(counts) == 1:
        return counts[0]
    codes, where = np.unique(np.concatenate([c for c, _ in counts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in counts])).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters in a text, and how often each
    occurs.  An n-gram may begin with the blank before a word or end with the one
    after it.  It is written as one number, 21 bits a letter."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letters[~_is_letter()[letters]] = BLANK
    found = []
    for start in range(0, len(letters), PIECE):
        a, b, c = (letters[start + k : start + k + PIECE] for k in range(3))
        pairs, triples = (a[: len(b)] << 21) + b, (a[: len(c)] << 42) + (b[: len(c)] << 21) + c
        # Neither a blank alone, nor one inside.
        kept = a[a != BLANK], pairs[pairs != (BLANK << 21) + BLANK], triples[b[: len(c)] != BLANK]
        found.append(np.unique(np.concatenate(kept), return_counts=True))
    return _added_up(found)


def most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The codes of the PROFILE most frequent n-grams, in order; among equals
    the smaller code comes first."""
    if len(codes) > PROFILE:
        frequent = counts >= np.partition(counts, -PROFILE)[-PROFILE]
        codes, counts = codes[frequent], counts[frequent]
    return codes[np.lexsort((codes, -counts))][:PROFILE]


def _count_by_language(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            piece = texts.map(len).cumsum() // PIECE
            codes, counts = _added_up([ngram_counts(" ".join(part)) for _, part in texts.groupby(piece)])
            yield pd.DataFrame({"lang": lang, "ngram": codes, "n": counts})


def language_profiles(labelled: DataFrame) -> DataFrame:
    """``lang, ngram, place``: the PROFILE most frequent n-grams of each
    language of ``labelled`` (lang, text), from place 0."""
    counts = labelled.select("lang", whole_text().alias("text")).mapInPandas(
        _count_by_language, "lang string, ngram long, n long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    ranked = totals.withColumn("place", F.row_number().over(order) - 1)
    return ranked.filter(F.col("place") < PROFILE).select("lang", "ngram", "place")


def predictor(profiles: pd.DataFrame):
    """A function from a text to its language and the closeness to it."""
    langs = sorted(profiles["lang"].unique())
    known = np.unique(profiles["ngram"].to_numpy(np.int64))
    places = np.full((len(langs), len(known) + 1), -1)
    rows = np.searchsorted(langs, profiles["lang"].tolist()) if langs else []
    places[rows, np.searchsorted(known, profiles["ngram"])] = profiles["place"]

    def predict(text: str) -> tuple[str, float]:
        top = most_frequent(*ngram_counts(text))
        if not langs or not len(top):
            return UNKNOWN, 0.0
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        place = places[:, at]
        distance = np.where(place < 0, PROFILE, np.abs(place - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (PROFILE * len(top))

    return predict


def is_held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0


def document_languages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score.

    Profiles are learnt from the documents with a ``lang`` that are not held
    out; a prediction reads nothing but the text.  ``score`` runs from 0 (no
    n-gram of the text is in the profile) to 1 (all are in their places).  A
    null text, one without letters, and every text where nothing could be
    learnt give ``und`` and 0.  Repeated rows count again in the profiles;
    equally close languages go by name; a null doc_id is held out; other
    columns are ignored.  An empty table gives an empty result.
    """
    learnt = docs.filter(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # PROFILE rows for each language.
    profiles = language_profiles(learnt.select("lang", "text")).toPandas()

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        language = predictor(profiles)
        for frame in frames:
            found = [language(text) for text in frame["text"]]
            yield frame[["doc_id", "held_out"]].assign(
                lang_pred=[lang for lang, _ in found], score=[score for _, score in found]
            )

    texts = docs.select("doc_id", is_held_out().alias("held_out"), whole_text().alias("text"))
    return texts.mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def predicted_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document."""
    return document_languages(read_table(spark, base_dir, "documents"))
