"""Quality rules: a table of thresholds compiled into one Spark projection.

``RULES`` states, per rule, a measure of the document and the range a clean
document keeps to.  ``quality_columns`` compiles the table into column
expressions (no user functions), so scoring a corpus is one scan without a
shuffle, whatever its size.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import SPACES, let, whole_text, words
from tallyrank.sources.tables import read_table

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish, matched in
#: lower case only: a text in capitals throughout has none.
STOP_WORDS = (
    "a", "and", "in", "is", "it", "of", "that", "the", "to", "was", "with",
    "das", "der", "die", "ein", "ist", "nicht", "sich", "und", "von", "zu",
    "de", "des", "du", "est", "et", "la", "le", "les", "pas", "un", "une",
    "el", "en", "es", "las", "los", "no", "por", "que", "se", "y",
)


class Rule(NamedTuple):
    """``measure`` / ``per`` must lie in [least, most]; a side that is None is
    open.  ``per`` of None compares the measure itself.  ``base`` rules
    decide ``base_failed``; the others can only reject more."""

    name: str
    measure: str
    per: str | None
    least: float | None
    most: float | None
    base: bool = False


RULES = (
    Rule("short", "n_words", None, 50, None, base=True),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 0.5, base=True),
    Rule("word_length", "word_chars", "n_words", 2, 20),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def _deleted(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least
    twice in ``tokens``, its first occurrence included.

    Windows are compared by a 64-bit hash.  Where some repeat, they are sorted
    with their positions, equal neighbours are marked, and the union of the
    marked windows is measured from the gaps between their positions.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda p, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))),
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        marked = F.filter(
            ordered,
            lambda w, k: (w["h"] == F.get(ordered, k + 1)["h"]).eqNullSafe(True)
            | (w["h"] == F.get(ordered, k - 1)["h"]).eqNullSafe(True),
        )
        return let(F.array_sort(F.transform(marked, lambda w: w["at"])), covered)

    def positions(windows: Column) -> Column:
        numbered = F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), let(F.sort_array(numbered), repeated)
        ).otherwise(F.lit(0).cast("long"))

    def windows(hashes: Column) -> Column:
        full = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return let(
            F.transform(full, lambda h, k: F.xxhash64(h, *(F.get(hashes, k + i) for i in range(1, width)))),
            positions,
        )

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), windows)


def measures(text: Column) -> Column:
    """Every count the rules read, as one struct."""

    def of_words(tokens: Column, lines: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(_deleted(text, SPACES)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_deleted(text, SYMBOLS))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(tokens).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(tokens, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: _deleted(line, SPACES) != "")
    return let(words(text), lambda tokens: let(lines, lambda kept: of_words(tokens, kept)))


def _passes(rule: Rule, m: Column) -> Column:
    """Bounds as products, so that a document without words divides nothing."""
    per = m[rule.per] if rule.per else F.lit(1)
    ok = F.lit(True)
    if rule.least is not None:
        ok = ok & (m[rule.measure] >= per * F.lit(rule.least))
    if rule.most is not None:
        ok = ok & (m[rule.measure] <= per * F.lit(rule.most))
    return ok


def quality_columns(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed``, ``kept``
    and ``failed_rules`` (names, in the order of the table).

    A null or empty text has no words and fails the length rule.  Repeated
    rows are judged each for itself; other columns of ``docs`` are ignored.
    """
    scored = docs.select("doc_id", measures(whole_text()).alias("m"))
    m = F.col("m")
    base = F.lit(False)
    for rule in rules:
        if rule.base:
            base = base | ~_passes(rule, m)
    failed = F.array_compact(F.array(*(F.when(~_passes(r, m), F.lit(r.name)) for r in rules)))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id",
        *(m[c].alias(c) for c in counts),
        base.alias("base_failed"),
        (F.size(failed) == 0).alias("kept"),
        failed.alias("failed_rules"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_columns(read_table(spark, base_dir, "documents"))


def passing_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass every rule, with their own columns."""

    # One expression: as a column, the measures would be worked out anew for
    # every rule once the filter is pushed down.
    def passes_all(m: Column) -> Column:
        return reduce(Column.__and__, (_passes(rule, m) for rule in RULES))

    return docs.filter(let(measures(whole_text()), passes_all))
