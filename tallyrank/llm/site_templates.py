"""Main text of web pages, with site templates removed.

Every page is parsed into blocks of text and the elements around them, each with
a hash of its subtree.  Spark counts, per host, on how many distinct articles a
subtree occurs; subtrees that recur are template, and their blocks are deleted.
What is a menu, advert, form or reader comment by its element, role or class goes
already while parsing.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.components import stored
from tallyrank.operators.joins import BROADCAST_MAX_BYTES, broadcast_if_small
from tallyrank.sources.tables import read_table

#: A subtree is template when at least this many distinct articles of a host
#: have it in the same place.  No share of the host is asked for: a section's menu
#: is on few of its pages.
LEAST_ARTICLES = 3
#: Items, cells, and all that is inside a marked article recur in ordinary text
#: too, as do subtrees in changing places.  They are template only on this many
#: articles and this share of the host's.
LEAST_FOR_TEXT = 10
LEAST_SHARE_FOR_TEXT = 0.5
#: Pages that share their longest block are versions of one article.  So many of
#: the longest are kept, as the first may itself be on most of the host's pages.
LONGEST = 3

#: A name with or without a value; only a quote that begins the value quotes it.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TAG = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([A-Za-z][^\s/>]*+)((?:[\s/]*+{_ATTRIBUTE})*+)[\s/]*+>)""", re.S
)
_VALUES = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
#: Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that hold no article text.
DROPPED = {
    "head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object", "canvas",
    "audio", "video", "label", "fieldset",
}
#: Words in a class, id or role that mark the same, if the rest of the name only
#: says where it is: a "site-menu" is marked, a "share-price" is not.
MARKED = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "form",
    "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
    "promotion", "related", "replies", "reply", "respond", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
PLACES = {
    "area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "global", "group", "header",
    "inner", "item", "left", "links", "list", "main", "outer", "page", "panel", "primary", "reader", "right",
    "secondary", "section", "site", "thread", "top", "user", "wrap", "wrapper",
}
#: Marks of an article element that is a reader's comment.
COMMENTS = {"comment", "comments", "replies", "reply", "respond"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that hold one item or cell.
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that hold the main text.
ROOTS = {"article", "main"}
#: An element that ends an open one of the given names.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little")


def _joined(*hashes: int) -> int:
    """One hash of several in order."""
    total = 0x9E3779B97F4A7C15
    for value in hashes:
        total = (total ^ value) * 0xBF58476D1CE4E5B9 % 2**64
        total ^= total >> 31
    return total


def _is_dropped(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED or (name == "header" and not in_article):
        return True
    if not attributes:
        return False
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _VALUES.finditer(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", values.get("style", "")):
        return True
    if name in ("main", "body", "html"):
        return False
    marks = COMMENTS if name == "article" else MARKED
    for given in " ".join(values.get(key, "") for key in ("class", "id", "role")).split():
        words = set(re.findall("[^\\W\\d_]+", given))
        if words & marks and words <= marks | PLACES:
            return True
    return False


class _Element:
    """An open element that begins a block: where its text starts, its subtree
    so far, and its place among its siblings."""

    def __init__(self, name: str, first: int, parent: _Element | None) -> None:
        self.name, self.first, self.end, self.parent = name, first, first, parent
        self.subtree, self.children, self.holds_root = _joined(*name.encode()), 0, name in ROOTS
        self.number = 0
        if parent:
            self.number, parent.children = parent.children, parent.children + 1


def parse_blocks(page: str) -> tuple[list[str], list[dict]]:
    """The blocks of text in page order, and the elements around them: the
    range of their blocks and the keys by which they may recur, odd for those of
    text.  If at least half of the text is in articles (or else in a main
    element), only what is inside counts."""
    stack: list[tuple[str, int, _Element | None]] = []  # name, dropped, element
    opened: Counter[str] = Counter()
    roots: Counter[str] = Counter()
    blocks: list[tuple[str, int]] = []
    elements: list[_Element] = []
    inner: _Element | None = None
    text: list[str] = []
    dropped = at = 0

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                blocks.append((words, 2 if roots["article"] else 1 if roots["main"] else 0))
                if inner:
                    inner.subtree = _joined(inner.subtree, _hash(words))
            text.clear()

    def close(depth: int) -> None:
        nonlocal dropped, inner
        while len(stack) > depth:
            name, was_dropped, element = stack.pop()
            dropped -= was_dropped
            opened[name] -= 1
            if element:
                roots[name] -= name in ROOTS
                element.end = len(blocks)
                inner = element.parent
                if inner:
                    inner.subtree = _joined(inner.subtree, element.subtree)
                    inner.holds_root |= element.holds_root

    while at < len(page):
        tag = _TAG.search(page, at)
        if not dropped:
            text.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE and not dropped:
            end_block()
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1) if opened[name] else ():
                if stack[depth][0] == name:
                    close(depth)
                    break
                if stack[depth][0] in ("article", "main", "body") and name in INLINE | {"p"}:
                    break
            continue
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == "p" or stack[depth][0] in CLOSES.get(name, ()):
                    close(depth)
                    break
                if stack[depth][0] not in INLINE:
                    break
        is_dropped = int(_is_dropped(name, tag[3], roots.total() > 0))
        dropped += is_dropped
        element = None
        opened[name] += 1
        if not dropped and name not in INLINE:
            element = inner = _Element(name, len(blocks), inner)
            elements.append(element)
            roots[name] += name in ROOTS
        stack.append((name, is_dropped, element))
    end_block()
    close(0)

    sizes = Counter()
    for words, root in blocks:
        sizes[root] += len(words)
    best = 2 if 2 * sizes[2] >= sizes.total() else 1 if 2 * (sizes[2] + sizes[1]) >= sizes.total() else 0
    kept = [root >= best for _, root in blocks]
    before = [0]
    for is_kept in kept:
        before.append(before[-1] + is_kept)
    places: dict[_Element | None, tuple[int, int]] = {None: (0, 0)}
    around = []
    for element in elements:
        # Its way from the top, counted from the first and from the last sibling.
        start, end = places[element.parent]
        last = element.parent.children - element.number if element.parent else 0
        places[element] = (_joined(start, element.number), _joined(end, last))
        first, after = before[element.first], before[element.end]
        if first < after and not element.holds_root:
            keys = [element.subtree | 1]
            if not best and element.name not in ITEMS:
                keys += [_joined(element.subtree, place) & ~1 for place in places[element]]
            around.append({"first": first, "after": after, "keys": [k - 2**63 for k in keys]})
    return [words for (words, _), is_kept in zip(blocks, kept) if is_kept], around


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parsed = [parse_blocks(page) for page in frame["html"]]
        yield pd.DataFrame(
            {
                "page_id": frame["page_id"], "url": frame["url"], "host": frame["host"],
                "blocks": [blocks for blocks, _ in parsed], "elements": [elements for _, elements in parsed],
                "longest": [
                    [_hash(b) - 2**63 for b in sorted(blocks, key=len, reverse=True)[:LONGEST]] for blocks, _ in parsed
                ],
            }
        )


def _is_common(seen: str, n: str) -> F.Column:
    return (F.col(seen) >= LEAST_FOR_TEXT) & (F.col(seen) >= LEAST_SHARE_FOR_TEXT * F.col(n))


def with_articles(parsed: DataFrame) -> DataFrame:
    """``parsed`` with an ``article``: pages with the same one are versions of
    it.  An article is named by its longest block that most of the host lacks."""
    longest = parsed.select("host", F.posexplode("longest").alias("place", "block"))
    n = longest.filter("place = 0").groupBy("host").agg(F.count("*").alias("n"))
    seen = longest.groupBy("host", "block").agg(F.count("*").alias("seen")).filter(F.col("seen") >= LEAST_FOR_TEXT)
    # Six blocks of a host at most, as each is among LONGEST blocks on half of its pages.
    common = seen.join(n, "host").filter(_is_common("seen", "n")).groupBy("host").agg(F.collect_list("block").alias("common"))
    own = F.array_except("longest", F.coalesce("common", F.array().cast("array<long>")))
    article = F.coalesce(F.get(own, F.lit(0)), F.get("longest", F.lit(0)))
    return parsed.join(broadcast_if_small(common), "host", "left").withColumn("article", article).drop("common")


def template_subtrees(parsed: DataFrame) -> DataFrame:
    """``host, key`` of the subtrees that recur across distinct articles of a
    host.  Versions of one article count once, so they never make it a template."""
    keys = F.array_distinct(F.flatten("elements.keys"))
    pages = with_articles(parsed)
    found = pages.select("host", "article", F.explode(keys).alias("key")).distinct()
    seen = found.groupBy("host", "key").agg(F.count("*").alias("seen")).filter(F.col("seen") >= LEAST_ARTICLES)
    n = pages.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("n"))
    is_text = F.col("key").bitwiseAND(F.lit(1)) == 1
    return seen.join(broadcast_if_small(n), "host").filter(~is_text | _is_common("seen", "n")).select("host", "key")


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text, n_chars.

    Character references are decoded, white space inside a block is one space,
    and the blocks are joined by line feeds.  A null or empty page has an
    empty text.  Pages without a host are a site of their own.  Repeated rows
    are each returned; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[^/]*//([^/?#]+)", 1)), F.lit(""))
    raw = pages.select("page_id", "url", F.xxhash64(host).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    schema = (
        "page_id long, url string, host long, blocks array<string>, "
        "elements array<struct<first: int, after: int, keys: array<long>>>, longest array<long>"
    )
    blocks = raw.mapInPandas(_parse, schema).withColumn("row", F.monotonically_increasing_id())
    parsed = stored(spark, blocks, "page-blocks")
    templates = broadcast_if_small(template_subtrees(parsed))
    element = F.explode("elements").alias("element")
    found = parsed.select("row", "host", element).select("row", "host", "element", F.explode("element.keys").alias("key"))
    hits = found.join(templates, ["host", "key"]).select("row", "element.first", "element.after").distinct()
    hits = stored(spark, hits, "page-templates")
    ranges = hits.groupBy("row").agg(F.collect_list(F.struct("first", "after")).alias("template"))
    # A range takes under 64 bytes, its share of the row and the hash table included.
    if hits.count() * 64 <= BROADCAST_MAX_BYTES:
        ranges = F.broadcast(ranges)

    def is_template(number: F.Column) -> F.Column:
        return F.exists("template", lambda r: (r["first"] <= number) & (number < r["after"]))

    kept = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda b, number: ~is_template(number))
    )
    text = F.array_join(kept, "\n")
    return parsed.join(ranges, "row", "left").select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark, read_table(spark, base_dir, "pages"))
