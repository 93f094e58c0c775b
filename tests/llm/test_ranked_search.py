"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyrank.llm import ranked_search
from tallyrank.llm.ranked_search import ranked_documents

DOCS = "doc_id long, text string, item_id string, score long"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m, score = 100 - 25 + (25 * c.total() * n_docs) // n_terms, 0
            for t in terms(text):
                held = sum(t in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
                score += weight * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made-up documents of 1 to 3,000 words, frequent words first."""
    rng, words = random.Random(5), [f"w{i}" for i in range(300)] + ["É", "naïve", "日本"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice((1, 5, 40, 40, 90))))) for i in range(400)]
    docs += [(400, " ".join(rng.choices(words, weights, k=3000))), (401, "w290 " * 40_000), (402, None), (403, " .!")]
    return docs + [(500 + i, docs[7][1].upper()) for i in range(30)] + [docs[9], docs[9]]


@pytest.fixture(scope="module")
def items():
    rng = random.Random(6)
    found = [(i, " ".join(f"w{int(300 * rng.random() ** 2)}" for _ in range(12))) for i in range(20)]
    return found + [(20, None), (21, ""), (22, "unheard-of"), (23, "w7, W7 naïve É 日本!"), (24, "w290"), (25, "w0 w1")]


def test_same_as_scoring_all(spark, texts, items, monkeypatch):
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts], DOCS).repartition(5)
    asked = spark.createDataFrame(items + items[:1], "item_id int, text string")
    want = sorted(expected(texts, items))
    assert sorted(map(tuple, ranked_documents(spark, docs, asked).collect())) == want
    # Several groups of items give the same.
    monkeypatch.setattr(ranked_search, "ITEMS", 7)
    assert sorted(map(tuple, ranked_documents(spark, docs, asked).collect())) == want


def test_bounds_are_never_too_low(spark, texts, items):
    docs = spark.createDataFrame([(*t, None, 1) for t in texts], DOCS)
    index = ranked_search.signature_index(spark, docs)
    blocks = index.collect()
    n_terms = sum(sum(b.n_terms) for b in blocks)
    n_docs = sum(len(b.ids) for b in blocks)
    asked = spark.createDataFrame(items, "item_id int, text string").collect()
    query = ranked_search.Query(asked, n_docs, n_terms)
    query.weigh(ranked_search._document_counts(index, query.hashes))
    known, loose = dict(texts), []
    for block in blocks:
        for row, doc_id in zip(query.bounds(block).T, block.ids):
            counts = Counter(t.encode() for t in terms(known[doc_id]))
            m = query.length_factor(counts.total())
            exact = np.array([query.score(i, counts, m) for i in range(len(items))])
            assert (row >= exact).all()
            loose.append(row.sum() / max(exact.sum(), 1))
    assert np.median(loose) < 1.3


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranked_documents(spark, none, items).count() == 0
    docs = spark.createDataFrame([(1, "word", None, None), (None, "word", None, None)], DOCS)
    assert ranked_documents(spark, docs, items.limit(0)).count() == 0
    assert [(r.item_id, r.doc_id) for r in ranked_documents(spark, docs, items).collect()] == [("a", 1)]
