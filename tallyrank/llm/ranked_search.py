"""Ranked search over bit-sliced Bloom signatures.

The index holds documents in blocks of similar size.  A block's signature has a
row of bits per hash position and a column per document, so a few rows, ANDed,
tell in which documents of the block a term may occur, and never miss one.
Terms are entered once per level of frequency; the levels that a document seems
to reach bound how often it has a term.  Weighted sums of these bits are upper
bounds of the scores.

A search first scores the documents with the highest bounds.  Their scores set
the least score that matters, and every document whose bound reaches it is then
scored exactly from its text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.components import stored
from tallyrank.llm.shingles import mix64, word_hashes
from tallyrank.operators.joins import BROADCAST_MAX_BYTES
from tallyrank.sources.tables import read_table

#: Documents returned for each item, and items searched together.
TOP = 20
ITEMS = 256
#: Rows of bits per term and level of a document, and how many of them it sets.
BITS = 12
HASHES = 6
#: Least number of rows, as a false match counts most in a short document.
LEAST_ROWS = 512
#: Most bits in a block's signature, and most documents.
BLOCK_BITS = 32_000_000
BLOCK_DOCUMENTS = 4_096
#: Level j stands for up to 2**j occurrences; the last one for any number.
LEVELS = 20
SCALE = 1_000_000_000

#: Bytes outside terms become spaces, A-Z become a-z.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_LEVEL_STEP, _HASH_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)

BLOCK = "ids array<long>, n_terms array<long>, signature binary, terms array<long>, n_docs array<long>"


def rows_of(hashes: np.ndarray, level: int | np.ndarray, n_rows: int) -> np.ndarray:
    """The signature rows of terms at a level, HASHES of them each."""
    keys = hashes + np.asarray(level).astype(np.uint64) * _LEVEL_STEP
    steps = np.arange(1, HASHES + 1, dtype=np.uint64) * _HASH_STEP
    return (mix64(keys[:, None] + steps) % np.uint64(n_rows)).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(counts)), LEVELS - 1).astype(np.int64)


def _block(ids: list, found: list[tuple[np.ndarray, np.ndarray]], n_rows: int) -> dict:
    """One block from its documents' distinct terms and their counts."""
    doc = np.repeat(np.arange(len(found)), [len(terms) for terms, _ in found])
    terms = np.concatenate([terms for terms, _ in found])
    counts = np.concatenate([counts for _, counts in found])
    bits = np.zeros((n_rows, len(found)), bool)
    levels = _levels(counts)
    for level in range(levels.max() + 1):
        reach = levels >= level
        bits[rows_of(terms[reach], level, n_rows), doc[reach, None]] = True
    distinct, n_docs = np.unique(terms, return_counts=True)
    return {
        "ids": ids, "n_terms": [int(c.sum()) for _, c in found], "signature": np.packbits(bits, axis=1).tobytes(),
        "terms": distinct.view(np.int64), "n_docs": n_docs,
    }


def _index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        classes: dict[int, list] = {}
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            hashes, _ = word_hashes(text.translate(_TERM_BYTES))
            found = np.unique(hashes, return_counts=True)
            if len(hashes):
                entries = len(found[0]) + int(_levels(found[1]).sum())
                classes.setdefault(entries.bit_length(), []).append((doc_id, found))
        for size, members in classes.items():
            # Room for the documents with the most entries.
            n_rows = max(BITS << size, LEAST_ROWS)
            for part in batched(members, min(BLOCK_DOCUMENTS, max(BLOCK_BITS // n_rows, 1))):
                ids, found = zip(*part)
                yield pd.DataFrame([_block(list(ids), list(found), n_rows)])


def signature_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The blocks of all documents that have a term: ids, n_terms, signature,
    and per distinct term how many documents of the block hold it."""
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", whole_text().cast("binary").alias("text"))
    return stored(spark, texts.mapInPandas(_index, BLOCK), "signatures")


class Query:
    """A few items to search for, with the weights of their terms.

    ``n_docs`` and ``n_terms`` are the sizes of the corpus, ``held`` maps the
    hash of a term to the number of documents that hold it.
    """

    def __init__(self, items: list[Row], n_docs: int, n_terms: int) -> None:
        self.ids = [item.item_id for item in items]
        self.n_docs, self.n_terms = n_docs, n_terms
        self.terms = [Counter((item.text or "").encode().translate(_TERM_BYTES).split()) for item in items]
        names = sorted(set().union(*self.terms))
        self.place = {name: k for k, name in enumerate(names)}
        self.hashes = word_hashes(b" ".join(names))[0]
        self.weights: list[int] = []

    def weigh(self, held: dict[int, int]) -> None:
        for value in self.hashes.view(np.int64).tolist():
            self.weights.append(math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * held.get(value, 0) + 1))))

    def length_factor(self, n):
        return 100 - 25 + (25 * n * self.n_docs) // self.n_terms

    def score(self, item: int, counts: Counter, m: int) -> int:
        return sum(
            uses * self.weights[self.place[term]] * (SCALE * counts[term] // (1000 * counts[term] + 12 * m))
            for term, uses in self.terms[item].items()
            if term in counts
        )

    def bounds(self, block) -> np.ndarray:
        """An upper bound of the score of every document of a block, a row per item."""
        n_docs = len(block.ids)
        signature = np.frombuffer(block.signature, np.uint8).reshape(-1, -(-n_docs // 8))
        m = self.length_factor(np.asarray(block.n_terms, np.int64))
        places = [np.array([self.place[t] for t in terms], np.int64) for terms in self.terms]
        weights = [np.array([n * self.weights[self.place[t]] for t, n in terms.items()], float) for terms in self.terms]
        bounds, before = np.zeros((len(self.ids), n_docs), np.int64), 0
        held = np.full((len(self.hashes), signature.shape[1]), 255, np.uint8)
        for level in range(LEVELS):
            held &= np.bitwise_and.reduce(signature[rows_of(self.hashes, level, len(signature))], axis=1)
            if not held.any():
                break
            most = 2**level
            factor = SCALE * most // (1000 * most + 12 * m) if level < LEVELS - 1 else SCALE // 1000
            present = np.unpackbits(held, axis=1, count=n_docs)
            for item, (place, weight) in enumerate(zip(places, weights)):
                bounds[item] += (weight @ present[place]).astype(np.int64) * (factor - before)
            before = factor
        return bounds


def _document_counts(index: DataFrame, hashes: np.ndarray) -> dict[int, int]:
    """How many documents hold each of the terms."""
    wanted = np.sort(hashes.view(np.int64))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(wanted), np.int64)
        for frame in frames:
            for terms, n_docs in zip(frame["terms"], frame["n_docs"]):
                order = np.argsort(terms)
                at = np.minimum(np.searchsorted(terms, wanted, sorter=order), len(terms) - 1)
                total += np.where(terms[order[at]] == wanted, n_docs[order[at]], 0)
        yield pd.DataFrame({"term": wanted, "n": total})[total > 0]

    if not len(wanted):
        return {}
    counts = index.select("terms", "n_docs").mapInPandas(count, "term long, n long")
    return {row.term: row.n for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _with_bounds(index: DataFrame, choose: Callable[[Iterator], Iterator[pd.DataFrame]]) -> DataFrame:
    """``item, doc_id, bound`` as ``choose`` picks them from the blocks."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from choose(block for frame in frames for block in frame.itertuples(index=False))

    return index.select("ids", "n_terms", "signature").mapInPandas(search, "item int, doc_id long, bound long")


def highest_bounds(index: DataFrame, query: Query) -> DataFrame:
    """The TOP documents with the highest bounds for each item."""

    def choose(blocks: Iterator) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"item": [], "doc_id": [], "bound": []}, dtype="int64")
        for block in blocks:
            bounds = query.bounds(block)
            top = np.argsort(-bounds, axis=1, kind="stable")[:, :TOP]
            item = np.repeat(np.arange(len(bounds)), top.shape[1])
            found = {"item": item, "doc_id": np.asarray(block.ids)[top.ravel()], "bound": bounds[item, top.ravel()]}
            best = pd.concat([best, pd.DataFrame(found)]).sort_values("bound", ascending=False)
            best = best[best["bound"] > 0].groupby("item").head(TOP)
        yield best

    return _first(_with_bounds(index, choose), "bound")


def possible_documents(index: DataFrame, query: Query, least: np.ndarray) -> DataFrame:
    """Every document whose bound for an item reaches the item's ``least``."""

    def choose(blocks: Iterator) -> Iterator[pd.DataFrame]:
        for block in blocks:
            bounds = query.bounds(block)
            item, doc = np.nonzero(bounds >= least[:, None])
            yield pd.DataFrame({"item": item, "doc_id": np.asarray(block.ids)[doc], "bound": bounds[item, doc]})

    return _with_bounds(index, choose)


def _first(rows: DataFrame, value: str) -> DataFrame:
    """The TOP rows of each item by ``value``, then doc_id, with their rank."""
    order = Window.partitionBy("item").orderBy(F.desc(value), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)


def exact_scores(spark: SparkSession, docs: DataFrame, pairs: DataFrame, query: Query) -> DataFrame:
    """``item, doc_id, score`` for the ``pairs`` (item, doc_id), from the texts."""
    pairs = stored(spark, pairs.select("item", "doc_id").distinct(), "search-pairs")
    wanted = pairs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("item").alias("items"))
    # A pair takes under 64 bytes, its share of the id and the hash table included.
    if pairs.count() * 64 <= BROADCAST_MAX_BYTES:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, items in zip(frame["doc_id"], frame["text"], frame["items"]):
                counts = Counter(text.translate(_TERM_BYTES).split())
                m = query.length_factor(counts.total())
                rows += [(item, doc_id, query.score(item, counts, m)) for item in items.tolist()]
            yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    found = texts.join(wanted, texts["doc_id"] == wanted["id"]).select("doc_id", "text", "items")
    return found.mapInPandas(score, "item int, doc_id long, score long").filter("score > 0")


def _search(spark: SparkSession, docs: DataFrame, index: DataFrame, query: Query) -> DataFrame:
    query.weigh(_document_counts(index, query.hashes))
    first = _first(exact_scores(spark, docs, highest_bounds(index, query), query), "score")
    least = np.ones(len(query.ids), np.int64)
    for row in first.filter(F.col("rank") == TOP).collect():
        least[row["item"]] = row["score"]
    possible = possible_documents(index, query, least)
    return _first(exact_scores(spark, docs, possible, query), "score")


def ranked_documents(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The TOP documents of ``docs`` for each item (item_id, text): item_id,
    rank, doc_id, score, highest score first, then lowest doc_id.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, A-Z taken as a-z.  A term counts more the fewer documents hold it,
    and less the longer the document.  An item has fewer rows where fewer
    documents share a term with it, and none if its text is null or has no
    term.  Documents with a null text have no terms; those with a null doc_id
    are left out; rows that share a doc_id are ranked each.  Equal rows of
    ``items`` are searched once, rows that share only their item_id each by
    itself.  Other columns are ignored.  An empty table gives an empty result.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    index = signature_index(spark, docs)
    sizes = index.select(F.explode("n_terms").alias("n")).agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    if not sizes["docs"]:
        return results
    searched = stored(spark, items.select("item_id", F.col("text").cast("string").alias("text")).distinct(), "items")
    for block in batched(searched.toLocalIterator(), ITEMS):
        query = Query(list(block), sizes["docs"], sizes["terms"])
        names = spark.createDataFrame(list(enumerate(query.ids)), f"item int, item_id {item_type}")
        ranked = _search(spark, docs, index, query).join(F.broadcast(names), "item")
        results = results.union(stored(spark, ranked.select("item_id", "rank", "doc_id", "score"), "ranked"))
    return results


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_documents(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
