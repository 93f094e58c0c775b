"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tallyrank.llm.spelling_variants import near_pairs, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[tuple[int | None, str | None]]) -> dict:
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return rows


@pytest.mark.parametrize("letters", ["abc", "aiqyéÉ÷", "abcdefghijklmnopqrstuvwxyz"])
def test_same_as_all_pairs(spark, letters):
    """Made-up words: a few stems and many copies with up to two edits."""
    rng = random.Random(len(letters))
    stems, words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(12)], []
    for _ in range(4000):
        word = rng.choice(stems)
        for _ in range(rng.choice((0, 0, 0, 1, 1, 2))):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(("", rng.choice(letters), word[i] + rng.choice(letters))) + word[i + 1 :]
        words.append(rng.choice((word, word.upper() if word.isascii() else word)))
    texts = [(i, " ".join(words[i * 100 : i * 100 + 100])) for i in range(40)]
    texts += [(None, texts[0][1]), (3, texts[3][1]), (41, None), (42, ""), (43, "no! 12345 " + "x" * 50_000)]
    docs = spark.createDataFrame([(*t, "clash", 1) for t in texts], SCHEMA)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark, docs).collect()}
    assert got == expected(texts)
    assert any(form for form, *_ in got.values())


def test_chains_of_forms(spark):
    """A made-up chain: each word is one edit from a word twice as frequent."""
    chain = ["aaaaaa", "baaaaa", "bbaaaa", "bbbaaa", "bbbbaa", "bbbbba"]
    texts = [(i, " ".join([w] * (4 * 3**i))) for i, w in enumerate(chain)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.word: r.root for r in spelling_variants(spark, docs).collect()}
    assert got == {w: row[1] for w, row in expected(texts).items()}
    assert got[chain[0]] == chain[-1]


def test_empty_table(spark):
    assert spelling_variants(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("house", 9), ("houses", 4)], "word string, n long")
    plan = near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
