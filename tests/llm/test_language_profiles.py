"""Language profiles: accuracy on held-out documents, counts, odd input."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import pytest

from tallyrank.llm import language_profiles
from tallyrank.llm.language_profiles import document_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    langs = {r.doc_id: (r.lang, len(r.text or "")) for r in docs.collect()}
    rows = document_languages(docs).collect()
    assert len(rows) == len(langs)
    right = [r.lang_pred == langs[r.doc_id][0] for r in rows if r.held_out and langs[r.doc_id][1] >= 50]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


@pytest.mark.parametrize("piece", [1, 3, 1_000])
def test_ngrams_of_a_text(monkeypatch, piece):
    monkeypatch.setattr(language_profiles, "PIECE", piece)
    want = Counter()
    for word in ("été", "été", "a", "x", "y"):
        padded = f" {word} "
        want.update([*word, *(padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1))])
    codes, counts = language_profiles.ngram_counts("Été, 42 été! a\n x_y")
    written = ["".join(chr(code >> k & 0x1FFFFF) for k in (42, 21, 0) if code >> k) for code in codes.tolist()]
    assert dict(zip(written, counts.tolist())) == want
    top = language_profiles.most_frequent(codes, counts)
    assert top[0] == ord("é") and len(top) == len(codes)


def test_labels_of_held_out_documents_are_not_read(spark):
    """Made-up words of two languages; held-out rows carry a wrong label."""
    rng, rows = random.Random(1), []
    for i in range(300):
        lang = "xy"[i % 2]
        text = " ".join("".join(rng.choices("abcde" if lang == "x" else "defgh", k=5)) for _ in range(20))
        held_out = zlib.crc32(str(i).encode()) % 5 == 0
        rows.append((i, text, "wrong" if held_out else lang if i % 7 else None, "clash"))
    got = document_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.lang_pred == "xy"[r.doc_id % 2] for r in got)


def test_odd_rows(spark):
    rows = [
        (1, "ab " * 100_000, "x", None), (2, None, "x", None), (3, "", "x", None), (4, "12 ½ !", "x", None),
        (None, "ab", "x", None), (6, "日本語", None, None), (7, "q" * 300_000, "y", None), (1, "ab", "x", None),
        (9, "cd cd", "y", None), (10, "ab", "x", None), (12, "cd", "y", None),
    ]
    got = document_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.lang_pred for r in got if r.doc_id in (2, 3, 4)} == {"und"}
    assert {r.lang_pred for r in got if r.doc_id in (1, None)} == {"x"}
    assert document_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    unlabelled = spark.createDataFrame([(1, "ab", None, None)], SCHEMA)
    assert document_languages(unlabelled).first().lang_pred == "und"
