"""Spelling variants of the words of a corpus, grouped under their usual form.

Two words that differ by one inserted, deleted or replaced letter have nearly
the same letters: as a binary vector with one place per letter and repetition,
their multisets lie at a Hamming distance of two at most.  The letters are
partitioned into PARTS parts.  At most two of these differ, so the two words
agree once the right two parts are left out.  Leaving out every pair of parts
gives each word its signatures; words that share one are compared, and no near
pair is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.components import stored
from tallyrank.sources.tables import read_table

#: Least length and number of occurrences of a word.
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word's usual form is at least this many times as frequent.
DOMINANCE = 2
#: One run in so many loses a letter before it is counted.
NOISE = 97
#: Parts of the letters.  More parts mean more signatures and fewer words on each.
PARTS = 8

LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for the words of ``docs``, after the letters that noise takes."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(whole_text(), F.lit(RUN), F.lit(0))).alias("run"))
    # lower() would also change accented letters.
    plain = F.octet_length("run") == F.length("run")
    runs = runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("run"))
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run"))
    at = (F.col("hash") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    heard = runs.select("run", F.crc32(named).alias("hash")).select(
        F.when(F.col("hash") % NOISE == 0, shorter).otherwise(F.col("run")).alias("word")
    )
    counts = heard.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= LEAST_COUNT)


def signatures(word: Column) -> Column:
    """A hash for each pair of parts, of the word's sorted letters without
    those of the pair."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    parts = ["".join(c for c in LETTERS if ord(c) % PARTS == part) for part in range(PARTS)]
    kept = [F.translate(letters, a + b, "") for a, b in combinations(parts, 2)]
    return F.array(*(F.xxhash64(F.lit(k), rest) for k, rest in enumerate(kept)))


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, na, b, nb``: the pairs of ``words`` (word, n) that one edit
    separates, each once, with a < b."""
    signed = words.select(F.explode(signatures(F.col("word"))).alias("signature"), "word", "n")
    a = signed.select("signature", F.col("word").alias("a"), F.col("n").alias("na"))
    b = signed.select("signature", F.col("word").alias("b"), F.col("n").alias("nb"))
    alike = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1)
    near = a.join(b.hint("merge"), "signature").filter(alike & (F.levenshtein("a", "b", 1) == 1))
    return near.select("a", "na", "b", "nb").distinct()


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (word, form): the end of each chain of
    forms.  Every round doubles the steps taken; as counts at least double
    along a chain, a few rounds suffice."""
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Neither side is small: a broadcast would pass the words through one machine.
        moved = roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        moved = stored(spark, moved, "forms")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per word of ``docs``: word, form, root, n, n_near, form_n.

    Words are runs of letters up to U+00FF, A-Z taken as a-z, with at least
    five letters and three occurrences (``n``).  To stand for misspellings,
    about one run in 97, chosen by a hash of doc_id and run, loses a letter
    first.  ``n_near`` counts the words one edit away; ``form`` is the most
    frequent of them (ties: the first in code-point order) if it is at least
    twice as frequent as the word, with its count ``form_n``; ``root`` is the
    last form reached from the word, or the word itself.

    A null text has no words, a null doc_id counts as empty, repeated rows
    count again, and other columns are ignored.  An empty table gives an empty
    result.
    """
    words = stored(spark, word_counts(docs), "words")
    pairs = stored(spark, near_pairs(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("nb").alias("n")).union(
        pairs.select("b", "a", "na")
    )
    best = F.min(F.struct((-F.col("n")).alias("minus"), "near")).alias("best")
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = words.join(nearest.hint("merge"), "word", "left")
    usual = -F.col("best.minus") >= DOMINANCE * F.col("n")
    known = stored(
        spark,
        known.select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.minus")).alias("form_n"),
        ),
        "usual-forms",
    )
    roots = last_forms(spark, known.filter("form IS NOT NULL"))
    return known.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words of all documents with their usual forms."""
    return spelling_variants(spark, read_table(spark, base_dir, "documents"))
