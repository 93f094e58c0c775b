"""Language-model scores by stupid backoff over n-gram counts of the corpus.

Texts are held in blocks of documents.  A block sends each of its distinct
n-grams once, with its count, to the partition that the n-gram's hash names;
there the counts of all blocks are added up, and the totals go back to the
blocks that asked.  Each document is then scored against the counts of all
other documents: its own are taken off, so that a text does not vouch for
itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.components import stored
from tallyrank.llm.shingles import mix64, word_hashes
from tallyrank.sources.tables import read_table

#: Longest n-grams.
ORDER = 3
#: Factor for every step back to a shorter n-gram.
BACKOFF = 0.4
#: Count of a word that no other document has.
UNSEEN = 0.5
#: Bytes of text in a block, and words per partition of the count table.
BLOCK_BYTES = 6_000_000
PARTITION_WORDS = 4_000_000
#: Bits by which the hashes of n-grams exceed the number of words: a count is
#: wrong once in some 100,000 n-grams, however large the corpus.
SPARE_BITS = 18

_PLACE = np.random.default_rng(5).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers compressed byte place by byte place: the high bytes of
    small ones are mostly zero."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def restored(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents: ids, words per document, the distinct words'
    hashes, frequent ones first, and the text as numbers of these."""
    for frame in frames:
        size = frame["text"].map(len).cumsum() // BLOCK_BYTES
        for _, part in frame.groupby(size.to_numpy(), sort=False):
            hashes, starts = word_hashes(b"\n".join(part["text"]))
            ends = np.cumsum(part["text"].map(len).to_numpy() + 1)
            n_words = np.diff(np.append(0, np.searchsorted(starts, ends)))
            known, codes, uses = np.unique(hashes, return_inverse=True, return_counts=True)
            frequent = np.argsort(-uses, kind="stable")
            number = np.empty(len(known), np.uint32)
            number[frequent] = np.arange(len(known))
            yield pd.DataFrame(
                {
                    "ids": [part["doc_id"].tolist()], "n_words": [n_words.tolist()], "known": [known[frequent].tobytes()],
                    "codes": [squeezed(number[codes])],
                }
            )


def _ngrams(row, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hash of the n-gram that starts at each word, in so
    many bits, and which words start one within their document."""
    words = np.frombuffer(row.known, np.uint64)[restored(row.codes, np.uint32)]
    n_words = np.asarray(row.n_words, np.int64)
    left = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for order in range(1, ORDER + 1):
        sums[: len(words) - order + 1] += words[order - 1 :] * _PLACE[order - 1]
        yield mix64(sums + np.uint64(order)) >> np.uint64(64 - bits), left >= order


def _asked(row, bits: int, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of a block in order of their partition, ascending
    within it, their counts and where each partition ends."""
    keys = np.concatenate([h[ok] for h, ok in _ngrams(row, bits)])
    distinct, counts = np.unique(keys, return_counts=True)
    part = (distinct % np.uint64(n_parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return distinct[order], counts[order], np.cumsum(np.bincount(part, minlength=n_parts))


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    asked = [np.cumsum(restored(k, np.uint64), dtype=np.uint64) for k in group["keys"]]
    keys = np.concatenate(asked)
    counts = np.concatenate([restored(c, np.uint32) for c in group["counts"]])
    _, where = np.unique(keys, return_inverse=True)
    totals = np.bincount(where, weights=counts)[where].astype(np.int64)
    ends = np.cumsum([len(k) for k in asked])[:-1]
    return pd.DataFrame(
        {"block": group["block"], "part": group["part"], "totals": [squeezed(t) for t in np.split(totals, ends)]}
    )


def score_block(row, keys: np.ndarray, totals: np.ndarray, n_corpus: int, bits: int) -> np.ndarray:
    """The log score of each document of a block."""
    n_words = np.asarray(row.n_words, np.int64)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    order = np.argsort(keys)
    keys, totals = keys[order], totals[order]
    score = np.zeros(0)
    context = np.zeros(0)
    for n, (hashes, ok) in enumerate(_ngrams(row, bits), 1):
        at = np.searchsorted(keys, hashes[ok])
        _, where, own = np.unique(doc[ok] * len(keys) + at, return_inverse=True, return_counts=True)
        count = np.zeros(len(doc))
        count[ok] = totals[at] - own[where]
        if n == 1:
            score = np.maximum(count, UNSEEN) / np.maximum(n_corpus - n_words[doc], 1)
        else:
            # The n-gram that starts at i scores word i + n - 1.
            ends = np.flatnonzero(ok) + n - 1
            seen = count[ok] > 0
            score[ends] = np.where(seen, count[ok] / np.maximum(context[ok], 1), BACKOFF * score[ends])
        context = count
    return np.bincount(doc, weights=np.log(score), minlength=len(n_words))


def ngram_scores(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, log_score (natural log,
    summed over the words) and mean_log_score.

    Words are separated by white space, A-Z taken as a-z.  A null or empty
    text has no words, a score of 0 and a null mean.  A repeated row counts as
    another document.  Other columns are ignored.
    """
    schema = "ids array<long>, n_words array<int>, known binary, codes binary"
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    blocks = texts.mapInPandas(_blocks, schema).withColumn("block", F.monotonically_increasing_id())
    blocks = stored(spark, blocks, "token-blocks")
    n_corpus = blocks.select(F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda s, n: s + n))).first()[0] or 0
    n_parts = max(n_corpus // PARTITION_WORDS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    bits = min(n_corpus.bit_length() + SPARE_BITS, 63)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                keys, counts, ends = _asked(row, bits, n_parts)
                parts = np.flatnonzero(np.diff(ends, prepend=0))
                cuts = ends[parts][:-1]
                if len(parts):
                    yield pd.DataFrame(
                        {
                            # Keys of a part ascend and have the same remainder, so what is
                            # sent is the gaps between their quotients: small numbers.
                            "block": row.block, "part": parts,
                            "keys": [
                                squeezed(np.diff(k // np.uint64(n_parts), prepend=np.uint64(0)))
                                for k in np.split(keys, cuts)
                            ],
                            "counts": [squeezed(c.astype(np.uint32)) for c in np.split(counts, cuts)],
                        }
                    )

    def score(asked: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(asked.itertuples(index=False))
        keys, _, _ = _asked(row, bits, n_parts)
        totals = [restored(t, np.int64) for t in answers.sort_values("part")["totals"]]
        scores = score_block(row, keys, np.concatenate([np.zeros(0, np.int64), *totals]), n_corpus, bits)
        return pd.DataFrame({"doc_id": row.ids, "n_words": row.n_words, "log_score": scores})

    counts = blocks.mapInPandas(ask, "block long, part int, keys binary, counts binary")
    totals = counts.groupBy("part").applyInPandas(_add_up, "block long, part int, totals binary")
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        score, "doc_id long, n_words long, log_score double"
    )
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How predictable each document is from all others."""
    return ngram_scores(spark, read_table(spark, base_dir, "documents"))
