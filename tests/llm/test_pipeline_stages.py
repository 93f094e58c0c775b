"""Stages that keep or drop whole rows, on repeated ids and odd columns."""

from __future__ import annotations

import random
from collections import Counter

from tallyrank.llm.mixing import mixed_documents
from tallyrank.llm.near_dedup import without_near_duplicates

DOCS = "doc_id long, text string, source string, uses int, used_id long, row long, block long"


def made_rows():
    """Made-up documents; id 0 has two texts, one of them nearly that of id 1."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(120)) for _ in range(40)]
    near = texts[1].replace(texts[1].split()[60], "edited", 1)
    rows = [(i, t, f"s{i % 3 if i < 30 else 0}") for i, t in enumerate(texts)]
    rows += [(0, near, "s0"), (50, None, None), (51, "", "s1"), (None, "no id here", "s1"), (52, "one two", "s2")]
    return [(*r, 1, 2, 3, 4) for r in rows]


def test_only_copies_are_dropped(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows + rows[:5], DOCS).repartition(4)
    left = without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    kept = Counter((r.doc_id, r.text) for r in left.collect())
    one = {(1, rows[1][1]), (0, rows[40][1])}
    assert sum(kept[k] for k in one) == 1
    assert all(kept[r[:2]] == 1 for r in rows if r[:2] not in one)
    assert without_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_mix_returns_whole_documents(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    uses = Counter(tuple(r) for r in mixed.collect())
    assert uses.keys() == set(rows) and set(uses.values()) <= {1, 2}
    assert mixed_documents(spark, docs.limit(0), "").count() == 0


def test_unique_ids_tell_rows_apart(spark):
    """Without repeated or null ids the rows are not numbered; the result is the same."""
    rows = [r for r in made_rows()[:40]]
    near = (60, rows[1][1] + " more", *rows[1][2:])
    docs = spark.createDataFrame([*rows, near], DOCS)
    kept = {r.doc_id for r in without_near_duplicates(spark, docs, "").collect()}
    assert kept == set(range(40))
    assert {r.doc_id for r in mixed_documents(spark, docs, "").collect()} == {*range(40), 60}
