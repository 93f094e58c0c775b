"""Main text of made-up pages: what must stay, what must go."""

from __future__ import annotations

import time

import pytest

from tallyrank.llm.site_templates import main_texts, parse_blocks

PAGES = "page_id long, url string, html string, blocks string"


@pytest.mark.parametrize(
    "page, blocks",
    [
        ('<article data-title="A hidden gem"><p>Text</p></article>', ["Text"]),
        ('<article><p hidden>no</p><p HIDDEN="">no</p><p style="display : none">no</p><p>Text</p></article>', ["Text"]),
        ('<article><p class="share-price">Up 3%</p><div class="site-menu">no</div></article>', ["Up 3%"]),
        ("<article><p title=don't>One</p><p>Two</p><p>It's three</p></article>", ["One", "Two", "It's three"]),
        ("""<article><p class="a"">One</p><p a'b>Two</p></article>""", ["One", "Two"]),
        ("<article><p>Teaser</p></article><p>The long main text is out here.</p>", ["Teaser", "The long main text is out here."]),
        ('<article><p>The story</p><article class="comment"><p>no</p></article></article>', ["The story"]),
        ('<article><p>The story</p></article><article class="user comment">no</article>', ["The story"]),
        ("<p>a&lt;b &#39;c&#39;\n  d<br>e <b>f</b>g<!-- <p>no --><p>h", ["a<b 'c' d e fg", "h"]),
        ("<nav><div>no</i></div></nav><p>Text<script>no</p></script>", ["Text"]),
        ("", []),
        ("5 < 6 and <", ["5 < 6 and <"]),
    ],
)
def test_blocks_of_a_page(page, blocks):
    assert parse_blocks(page)[0] == blocks


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "x" + "</div>" * 20_000, "<b>" * 20_000 + "x" + "</i><p>" * 20_000, "<nav>" + "<i></b>" * 20_000])
def test_deep_pages_take_seconds(page):
    start = time.monotonic()
    parse_blocks(page)
    assert time.monotonic() - start < 20


def texts(spark, rows):
    docs = spark.createDataFrame([(i, url, page, "clash") for i, url, page in rows], PAGES)
    return {r.page_id: r.text for r in main_texts(spark, docs).collect()}


def test_quotations_and_versions_stay(spark):
    quote = "<div><p>To be or not to be</p></div>"
    page = "<body><div><p>Home</p><p>World</p></div><div>{}</div></body>"
    rows = []
    for i in range(12):
        # Three pages quote the same passage, each after another paragraph more.
        body = "".join(f"<p>Paragraph {k} of page {i}, with its own words</p>" for k in range(i + 1)) + (quote if i < 3 else "")
        rows.append((i, f"http://plain/{i}", page.format(body + "<p>End</p>" * (i % 2))))
        rows.append((20 + i, f"http://marked/{i}", f"<article>{body}</article>"))
    # Three versions of one page, which differ in a word.
    rows += [(40 + i, f"http://versions/{i}", page.format(f"<p>Version {i}</p><p>What all of the versions say</p>")) for i in range(3)]
    rows += [(43 + i, f"http://versions/x{i}", page.format(f"<p>Another page, number {i}, of the same host</p>")) for i in range(3)]
    got = texts(spark, rows)
    assert all("To be or not to be" in got[i] and "To be or not to be" in got[20 + i] for i in range(3))
    assert not any("Home" in got[i] for i in (*range(12), *range(40, 46)))
    assert all(got[40 + i] == f"Version {i}\nWhat all of the versions say" for i in range(3))


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "no host", "<p>a</p>"), (None, "http://h/", "<p>b</p>"), (2, "no host", "<p>a</p>")]
    got = texts(spark, rows)
    assert got == {1: "", 2: "a", None: "b"}
    assert texts(spark, []) == {}
