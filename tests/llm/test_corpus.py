"""The corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyrank.llm import (
    exact_dedup, mixing, near_dedup, ngram_scores, personal_data, quality_rules, repeated_passages,
    sentencepiece_bpe, site_templates,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"
WORDS = [f"w{i}" for i in range(400)]


def _texts():
    """Made-up documents: prose, copies, near copies, odd and empty rows."""
    rng = random.Random(4)
    base = [" ".join(rng.choices(WORDS, k=150)) for _ in range(6)]
    near = [" ".join(w if i != 70 else "edited" for i, w in enumerate(t.split())) for t in base[:3]]
    return [*base, *near, base[0], base[0], "", None, " \n\t", "one two", "ONE  two", "x" * 3000, "ab " * 600]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, docs, empty):
    texts = [t or "" for t in _texts()]
    for r in exact_dedup.text_groups(spark, docs).collect():
        same = [i for i, t in enumerate(texts) if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    assert exact_dedup.text_groups(spark, empty).count() == 0
    twice = exact_dedup.text_groups(spark, docs.union(docs))
    assert twice.filter("kept").count() == len(set(texts))


def test_one_row_of_each_text_stays(spark, docs):
    texts = [t or "" for t in _texts()]
    # Document 4 also has the text of document 5, which stays there.
    again = docs.filter("doc_id = 5").withColumn("doc_id", F.lit(4).cast("long"))
    left = exact_dedup.without_copies(spark, docs.union(docs).union(again), "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted(
        (max(i for i, t in enumerate(texts) if t == text), text) for text in set(texts)
    )


def test_perfect_hash_rejects_strangers():
    keys = exact_dedup._words([os.urandom(32) for _ in range(5000)])
    bits, sizes = exact_dedup.build_levels(keys)
    assert sorted(exact_dedup.find_slots(keys, bits, sizes)) == list(range(5000))


def test_near_copies(spark, docs, empty):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark, docs).collect()}
    for i in range(3):
        assert got[6 + i].component_id == i and not got[6 + i].kept
    assert got[9].component_id == got[10].component_id == 0
    assert got[15].component_id == 14
    assert all(got[i].kept and got[i].n_shingles == 0 for i in (11, 12, 13))
    assert near_dedup.near_duplicates(spark, empty).count() == 0


def test_edited_copies_of_one_text(spark):
    """Made-up copies with one to six edits: linked as comparing all pairs says."""
    rng = random.Random(8)
    base, texts = rng.choices(WORDS, k=120), []
    for i in range(60):
        copy = list(base)
        for k in range(1 + i % 6):
            copy[rng.randrange(120)] = f"new{i}x{k}"
        texts.append(copy)
    sets = [{tuple(t[i : i + 4]) for i in range(117)} for t in texts]
    component = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark, docs).collect()}
    assert got == dict(enumerate(component))


def test_repeated_passages(spark, docs, empty):
    texts = [(t or "").encode() for t in _texts()]
    starts: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 399):
            starts[t[i : i + 400]] = starts.get(t[i : i + 400], 0) + 1
    for r in repeated_passages.without_repeats(spark, docs).collect():
        t = texts[r.doc_id]
        gone = {k for i in range(len(t) - 399) if starts[t[i : i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(t) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), len(gone), len([i for i in gone if i - 1 not in gone]))
    assert repeated_passages.without_repeats(spark, empty).count() == 0


def test_quality_counts(spark, docs, empty):
    for r in quality_rules.quality_columns(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", _texts()[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    kept = quality_rules.quality_columns(docs).filter("kept").count()
    assert quality_rules.passing_documents(spark, docs, "").count() == kept
    assert quality_rules.quality_columns(empty).count() == 0


def test_encoding_matches_the_library_and_round_trips(spark, docs):
    import sentencepiece

    path = sentencepiece_bpe.model_path()
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentencepiece_bpe.encoder(path)
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "▁", "\n", "é", "日", "\U0001f600", "0", "\x00", "<s>", "=" * 9]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)] + ["a" * 5000]
    ids = own.encode(texts)
    assert ids == library.encode(texts)
    assert [own.decode(i) for i in ids] == [library.decode(i) for i in ids]
    assert sentencepiece_bpe.encode_documents(docs).count() == docs.count()


def test_encoder_keeps_no_results_after_a_task(spark, docs):
    path = sentencepiece_bpe.model_path()

    def kept(frames):
        for frame in frames:
            yield frame.assign(id=len(sentencepiece_bpe.encoder(path).known))

    for encoded in (sentencepiece_bpe.encode_documents, sentencepiece_bpe.token_digests):
        encoded(docs).write.format("noop").mode("overwrite").save()
        # The same Python processes run these tasks.
        left = spark.range(0, 64, 1, 16).mapInPandas(kept, "id long").agg(F.max("id")).first()[0]
        assert left == 0


def test_personal_data(spark, empty):
    # Made-up addresses and numbers.
    texts = ["a.b@c.d_e@f.g 300.1.1.1 010.0.0.1", "4111 1111-1111 1111 +49 (30) 1234-567", None, "1" * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.personal_spans(spark, docs).collect()}
    assert got[0] == [("email", 0, 7), ("email", 7, 13), ("ip", 24, 33)]
    assert got[1] == [("card", 0, 19), ("phone", 20, 37)]
    assert got[2] == got[3] == []
    assert personal_data.personal_spans(spark, empty).count() == 0


def test_classifier_learns_from_every_base_span(spark):
    # Addresses made up for the test.
    texts = spark.range(4_000).select(F.concat(F.lit("mail to user"), "id", F.lit("@example.org now")).alias("text"))
    found = texts.select(
        F.monotonically_increasing_id().alias("row"),
        personal_data.base_spans(F.col("text")).alias("base"), personal_data.loose_spans(F.col("text")).alias("loose"),
    )
    assert personal_data.labelled_findings(found).select("row").distinct().count() == 4_000


def test_loose_personal_data_is_added(spark):
    """Made-up numbers and addresses; loose forms are as common as strict ones."""
    rng, texts = random.Random(3), []
    for i in range(80):
        number = f"30 {rng.randrange(10**6, 10**7)}"
        texts += [f"ring +49 {number} now", f"ring 49 {number} now", f"ask u{i}.x@site{i}.org or", f"ask u{i}.x(at)site{i}.org or"]
        texts += ["paid by 4111 1111 1111 1111 today", f"seen on 2021-03-{10 + i % 20} there"]
    texts.append("both 4111 1111 1111 1111 5500 0000 0000 0004 are")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.added] for r in personal_data.personal_spans(spark, docs).collect()}
    assert all(added[i] for i in range(480) if i % 6 in (1, 3))
    assert not any(added[i] for i in range(480) if i % 6 == 5)
    assert {"4111 1111 1111 1111", "5500 0000 0000 0004"} <= set(added[480])


def test_mix_uses_every_document_and_bounds_repeats(spark, docs, empty):
    mix = mixing.mix(spark, docs)
    assert mix.select("doc_id").distinct().count() == docs.count()
    assert mix.groupBy("doc_id").count().filter("count > 2").count() == 0
    assert mixing.mix(spark, empty).count() == 0


def test_scores_ignore_the_document_itself(spark, empty):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c d"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_scores.ngram_scores(spark, docs).collect()}
    assert got[1].log_score == got[2].log_score > got[3].log_score
    assert got[4].log_score == 0 and got[4].mean_log_score is None
    assert ngram_scores.ngram_scores(spark, empty).count() == 0


def test_scores_see_more_than_pairs_of_words(spark):
    """A text of known pairs scores less when its triple is unknown."""
    texts = ["a b x", "y b c", "a b c", "p q r", "p q r"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in ngram_scores.ngram_scores(spark, docs).collect()}
    # "a b c": a is 1 of 12 other words, "a b" follows 1 of 1 a, and "c" after
    # "a b" is unseen, so it steps back to "b c", 1 of 2 b.
    assert got[2] == pytest.approx(math.log(1 / 12 * 1 * 0.4 * 1 / 2))
    assert got[3] == pytest.approx(math.log(1 / 12))


def test_page_text(spark):
    page = "<nav>menu</nav><article><h1>T &amp; U</h1><p>{}  x<br>y<div class='ad'>buy</div><p>Sign up today</article>"
    rows = [(i, f"http://h/{i}", page.format(f"story {i}")) for i in range(12)] + [(99, None, None)]
    got = {r.page_id: r.text for r in site_templates.main_texts(
        spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "story 3 x y" and got[99] == ""


def test_templates_of_plain_pages(spark):
    """Made-up pages without an article element or telling names: a small
    host, and a large one with a menu in one section only."""
    page = "<body><div class='x1'><p>Home</p><p>World</p></div>{}<div class='x2'><p>Text of {}</p></div></body>"
    menu = "<div class='x3'><p>Results</p><p>Tables</p></div>"
    rows = [(i, f"http://small/{i}", page.format("", f"page {i}")) for i in range(4)]
    rows += [(i, f"http://large/{i}", page.format(menu if i < 16 else "", f"page {i}")) for i in range(10, 50)]
    # Cells that recur in some tables are text.
    table = "<table><tr><td>Yes</td><td>{}</td></tr></table>"
    rows += [(i, f"http://tables/{i}", page.format(table.format(i) if i < 54 else "", f"page {i}")) for i in range(50, 60)]
    # One article under many addresses is no template.
    rows += [(i, f"http://copies/{i}", page.format("", "one page")) for i in range(60, 80)]
    got = {r.page_id: r.text for r in site_templates.main_texts(
        spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Text of page {i}" for i in got if i < 50 or 54 <= i < 60)
    assert all(got[i] == f"Yes\n{i}\nText of page {i}" for i in range(50, 54))
    assert all("Text of one page" in got[i] for i in range(60, 80))
