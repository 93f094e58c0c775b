"""Removal of passages that occur more than once in a corpus, to the byte.

A byte goes when a string of LENGTH bytes that covers it also starts anywhere
else.  Every such string has an anchor, the position with the least hash among
its first ones, which depends on the string alone.  Neighbouring strings
mostly share their anchor, so a text falls into runs of strings with one
anchor, and equal strings lie in runs that agree on the bytes after it:

* runs that are equal throughout repeat in full;
* of runs that agree after the anchor but differ elsewhere, one of each kind
  is opened and its strings are compared one by one, by hash.

Only hashes are shuffled, and equal runs are counted before they meet, so a
passage in a third of all documents is no hot key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.components import stored
from tallyrank.llm.shingles import mix64
from tallyrank.operators.joins import broadcast_if_small
from tallyrank.sources.tables import read_table

#: Bytes in a repeated string.
LENGTH = 400
#: Positions among which the anchor of a string is chosen (a power of two).
ANCHORS = 128
#: Bytes after an anchor that every string with this anchor holds.
TAIL = LENGTH - ANCHORS + 1
#: Bytes of text hashed together.
BATCH_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Hashes:
    """Hashes of any substring of ``data``, from sums of its prefixes."""

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for k, factor in enumerate((_BASE, _INVERSE)):
                _powers[k] = np.cumprod(np.append(np.uint64(1), np.full(n + BATCH_BYTES, factor, np.uint64)))
        self.codes = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[self.codes] * _powers[0][: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def _anchors(hashes: Hashes) -> np.ndarray:
    """For every position, the anchor of the string that starts there."""
    n = len(hashes.codes)
    at = np.arange(n - 15)
    key = (hashes.of(at, at + 16) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    step = 1
    while step < ANCHORS:
        key = np.minimum(key[:-step], key[step:])
        step *= 2
    return (key & np.uint64(0xFFFFFFFF)).astype(np.int64)


def find_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of all texts: text number, first start, number of starts, hash
    after the anchor, hash of the whole run."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = b"".join(texts)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    first = np.cumsum(sizes) - sizes
    count = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    starts = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[text]
    anchor = _anchors(hashes)[starts]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    lo, at = starts[new], anchor[new]
    n = np.diff(np.append(new, len(starts)))
    tail = hashes.of(at, at + TAIL)
    whole = mix64(hashes.of(lo, lo + n - 1 + LENGTH) + (at - lo).astype(np.uint64))
    return text[new], lo - first[text[new]], n, tail.view(np.int64), whole.view(np.int64)


def _batches(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    sizes = frame["text"].map(len).cumsum() // BATCH_BYTES
    for _, part in frame.groupby(sizes.to_numpy(), sort=False):
        yield part


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in _batches(frame):
            text, lo, n, tail, whole = find_runs(part["text"].tolist())
            yield pd.DataFrame({"key": part["key"].to_numpy()[text], "lo": lo, "n": n, "tail": tail, "whole": whole})


def _strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the runs of each text, by hash."""
    for frame in frames:
        for key, text, runs in zip(frame["key"], frame["text"], frame["runs"]):
            lo, n = (np.array([r[c] for r in runs], np.int64) for c in ("lo", "n"))
            at = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            string = Hashes(text).of(at, at + LENGTH).view(np.int64)
            yield pd.DataFrame({"key": key, "at": at, "string": string})


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """``text`` without ``spans`` (start, end), the bytes removed and the
    number of separate places."""
    kept, at, removed, places = [], 0, 0, 0
    reach = -1
    for start, end in sorted(spans):
        if start > reach:
            kept.append(text[at:start])
            places += 1
        removed += max(end - max(start, at), 0)
        at = reach = max(at, end)
    return b"".join([*kept, text[at:]]), removed, places


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, spans in zip(frame["text"], frame["spans"]):
            kept, removed, places = cut(text, [(s["start"], s["end"]) for s in spans])
            rows.append((len(text), removed, places, kept))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        out.insert(0, "doc_id", frame["doc_id"].to_numpy())
        yield out


def repeated_spans(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``of, spans``: for each text (key, text as bytes) with repeats, the
    byte ranges that repeated strings cover; ranges may overlap."""
    schema = "key long, lo long, n long, tail long, whole long"
    runs = stored(spark, texts.mapInPandas(_runs, schema), "runs")
    kinds = runs.groupBy("tail", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "lo", "n")).alias("one")
    )
    kinds = stored(spark, kinds, "run-kinds")
    # Runs that repeat in full; equal runs have equal tails.
    repeated = runs.select("key", "lo", "n", "whole").join(kinds.filter("copies > 1").select("whole"), "whole")
    full = repeated.select("key", F.col("lo").alias("start"), (F.col("lo") + F.col("n") - 1 + LENGTH).alias("end"))
    # Tails with several kinds of runs, one of them not yet known to repeat.
    mixed = kinds.groupBy("tail").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
    opened = kinds.join(mixed.filter("kinds > 1 AND least = 1").select("tail"), "tail")
    by_text = opened.groupBy(F.col("one.key").alias("of")).agg(
        F.collect_list(F.struct("one.lo", "one.n")).alias("runs")
    )
    by_text = stored(spark, by_text, "opened-runs")
    few = broadcast_if_small(by_text.select("of"))
    wanted = texts.join(few, texts["key"] == few["of"], "left_semi").dropDuplicates(["key"])
    wanted = wanted.join(by_text, wanted["key"] == by_text["of"]).select("key", "text", "runs")
    strings = stored(spark, wanted.mapInPandas(_strings, "key long, at long, string long"), "strings")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    single = strings.join(twice, "string").select("key", F.col("at").alias("start"), (F.col("at") + LENGTH).alias("end"))
    return full.union(single).groupBy(F.col("key").alias("of")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and
    ``kept`` (the remaining bytes).

    Texts are UTF-8 bytes; a null text is empty.  Repeated strings within one
    text count, also overlapping ones; none crosses from one text to another.
    Repeated rows repeat each other.  All strings are judged on the input, so
    every copy of a passage goes.  An empty table gives an empty result.
    """
    text = whole_text()
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.cast("binary").alias("text"))
    spans = stored(spark, repeated_spans(spark, texts.select("key", "text")), "repeated-spans")
    hit = broadcast_if_small(spans.select("of"))
    clean = texts.join(hit, texts["key"] == hit["of"], "left_anti").select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"),
    )
    touched = texts.join(hit, texts["key"] == hit["of"], "left_semi")
    touched = touched.join(spans, touched["key"] == spans["of"]).select("doc_id", "text", "spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return clean.union(touched.mapInPandas(_cut, schema))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document, with a
    digest of what remains."""
    cleaned = without_repeats(spark, read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
