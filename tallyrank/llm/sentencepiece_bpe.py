"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Texts are cut where no piece of the vocabulary can span, mostly between words.
All new segments of a batch are encoded together: their symbols lie in one
flat array, and each round finds the best-ranked pair of every segment, merges
the leftmost one in all segments at once, and closes the gaps, until no pair
remains.  Results are kept per segment, so a frequent word is encoded once in
a task.

The ids are those of the sentencepiece library for BPE models with the
identity normaliser, a dummy prefix and byte fallback.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import batches, whole_text
from tallyrank.sources.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Documents encoded together, and letters in segments whose results are kept.
BATCH_DOCUMENTS = 128
KEPT_LETTERS = 5_000_000
#: Segments above this many symbols are merged with a heap: rounds over one
#: long segment would take time in the square of its length.
LONG_SEGMENT = 2_000
NO_PAIR = np.iinfo(np.int32).max


codecs.register_error("replace_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class _Table(dict):
    """A dict that makes missing values with ``make(key)``."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        self[key] = value = self.make(key)
        return value


class Encoder:
    """A BPE model read from a sentencepiece model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = [
            b"" if model.is_control(i) else " \u2047 ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(self.pieces)
        ]
        for b, i in enumerate(self.byte_ids):
            self.output[i] = bytes([b])
        own = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        # Single characters inside pieces get symbols even if they are no pieces.
        symbols = dict(own)
        for c in sorted(set("".join(own))):
            symbols.setdefault(c, len(self.pieces) + len(symbols) - len(own))
        self.symbols, self.n_pieces = symbols, n
        self.characters = {i: c for c, i in symbols.items() if i >= n}
        self.spelt = _Table(self._spell)
        self.kept = 0
        # Ranks by falling score; equal scores share a rank.
        scores = sorted({model.get_score(i) for i in own.values()}, reverse=True)
        rank = {s: k for k, s in enumerate(scores)}
        self.width = max(symbols.values()) + 2
        pairs = {}
        for p, i in own.items():
            for cut in range(1, len(p)):
                left, right = symbols.get(p[:cut]), symbols.get(p[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = (rank[model.get_score(i)], i)
        self.pairs = pairs
        keys = np.array(sorted(pairs), np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.ranks = np.array([pairs[k][0] for k in keys.tolist()] + [NO_PAIR], np.int32)
        self.merged = np.array([pairs[k][1] for k in keys.tolist()] + [0], np.int32)
        inner = {p[i : i + 2] for p in own for i in range(len(p) - 1)}
        if any(pair[1] == SPACE and pair[0] != SPACE for pair in inner):
            raise ValueError("pieces that span words are not supported")
        # No piece holds these, so a text can be cut on both their sides.
        loose = "".join(c for c in "\n\t\r" if c not in symbols)
        self.cut = re.compile(f"{SPACE}+[^{SPACE}{loose}]*|[{loose}]|[^{SPACE}{loose}]+" if loose else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, tuple[str, int, bytes]] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols and where its entry is."""
        wanted = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR), at

    def merge_rounds(self, segments: list[str]) -> list[list[int]]:
        """The symbols left of each segment when no pair remains.  Characters
        that no piece holds stay as negative code points."""
        lengths = np.array([len(s) for s in segments], np.int64)
        text = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        codes, back = np.unique(text, return_inverse=True)
        sym = np.array([self.symbols.get(chr(c), -int(c) - 1) for c in codes.tolist()], np.int32)[back]
        seg = np.repeat(np.arange(len(segments)), lengths)
        done: list = [None] * len(segments)
        rank = np.full(len(sym), NO_PAIR, np.int32)
        at = np.zeros(len(sym), np.int64)
        inside = np.flatnonzero((seg[1:] == seg[:-1]) & (sym[1:] >= 0) & (sym[:-1] >= 0))
        rank[inside], at[inside] = self._look_up(sym[inside], sym[inside + 1])
        while len(sym):
            first = np.flatnonzero(np.append(True, seg[1:] != seg[:-1]))
            size = np.diff(np.append(first, len(sym)))
            best = np.minimum.reduceat(rank, first)
            over = best == NO_PAIR
            if over.any():
                out = sym[gone := np.repeat(over, size)].tolist()
                ends = np.cumsum(size[over]).tolist()
                for s, a, b in zip(seg[first[over]].tolist(), [0, *ends], ends):
                    done[s] = out[a:b]
                sym, seg, rank, at = sym[~gone], seg[~gone], rank[~gone], at[~gone]
                best, size = best[~over], size[~over]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            hit = hit[np.append(True, seg[hit[1:]] != seg[hit[:-1]])]
            sym[hit] = self.merged[at[hit]]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            moved = hit - np.arange(len(hit))
            sym, seg, rank, at = sym[keep], seg[keep], rank[keep], at[keep]
            # Only pairs that touch a merged symbol have changed.
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            rank[touched] = NO_PAIR
            touched = touched[touched + 1 < len(sym)]
            touched = touched[(seg[touched] == seg[touched + 1]) & (sym[touched] >= 0) & (sym[touched + 1] >= 0)]
            rank[touched], at[touched] = self._look_up(sym[touched], sym[touched + 1])
        return done

    def merge_long(self, segment: str) -> list[int]:
        """The same for one long segment, with a heap of pairs."""
        sym = [self.symbols.get(c, -ord(c) - 1) for c in segment]
        after, before = [*range(1, len(sym)), -1], [-1, *range(len(sym) - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and sym[i] >= 0 and sym[j] >= 0:
                if found := self.pairs.get(sym[i] * self.width + sym[j]):
                    heapq.heappush(heap, (found[0], i, sym[i], sym[j], found[1]))

        for i in range(len(sym) - 1):
            offer(i, i + 1)
        dead = [False] * len(sym)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if dead[i] or j < 0 or sym[i] != left or sym[j] != right:
                continue
            sym[i], dead[j], after[i] = merged, True, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s, gone in zip(sym, dead) if not gone]

    def _spell(self, symbol: int) -> tuple[str, int, bytes]:
        """Ids, their number and the decoded bytes of one symbol; what is no
        piece is spelt in bytes."""
        if 0 <= symbol < self.n_pieces:
            return str(symbol), 1, self.output[symbol]
        data = (chr(-symbol - 1) if symbol < 0 else self.characters[symbol]).encode()
        return ",".join(str(self.byte_ids[b]) for b in data), len(data), data

    def _learn(self, segments: set[str]) -> None:
        short = [s for s in segments if len(s) <= LONG_SEGMENT]
        long = [s for s in segments if len(s) > LONG_SEGMENT]
        spelt, known = self.spelt, self.known
        for s, symbols in zip(short + long, self.merge_rounds(short) + [self.merge_long(s) for s in long]):
            parts = [spelt[x] for x in symbols]
            known[s] = (
                (",".join([p[0] for p in parts]), sum([p[1] for p in parts]), b"".join([p[2] for p in parts]))
                if len(parts) > 1
                else parts[0]
            )

    def segments(self, texts: list[str]) -> list[list[tuple[str, int, bytes]]]:
        """Per text, its segments as (ids joined by commas, number of ids,
        decoded bytes)."""
        cut = [self.cut.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        used = set().union(*cut) if cut else set()
        new = used.difference(self.known)
        if new:
            self.kept += sum(map(len, new))
            if self.kept > KEPT_LETTERS:
                self.known.clear()
                self.kept, new = sum(map(len, used)), used
            self._learn(new)
        known = self.known
        return [[known[s] for s in c] for c in cut]

    def forget(self) -> None:
        """Drop the kept results."""
        self.known.clear()
        self.kept = 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [_numbers(parts) for parts in self.segments(texts)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first.
        Each byte that is not UTF-8 becomes one replacement character."""
        text = b"".join(self.output[i] for i in ids).decode("utf-8", "replace_each_byte")
        first = next((i for i in ids if self.output[i]), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


@lru_cache(maxsize=2)
def encoder(model_file: str) -> Encoder:
    """The model, read once per Python process."""
    return Encoder(model_file)


def model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _numbers(parts: list[tuple[str, int, bytes]]) -> list[int]:
    return [int(i) for ids, _, _ in parts for i in ids.split(",")]


def _in_segments(
    frames: Iterator[pd.DataFrame], model_file: str | None
) -> Iterator[tuple[pd.DataFrame, list[list[tuple[str, int, bytes]]]]]:
    """The documents in batches, each with the segments of its texts.

    The Python process goes on to tasks of other steps, so the results kept
    for this one are dropped at its end.
    """
    model = encoder(model_file or model_path())
    try:
        for part in batches(frames, BATCH_DOCUMENTS):
            yield part, model.segments(part["text"].tolist())
    finally:
        model.forget()


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (array of int): the tokens of each whole text.

    A null or empty text has no tokens.  Rows are encoded each for itself, so
    repeated rows and other columns of ``docs`` make no difference.
    ``model_file`` must be readable by every executor; by default it is found
    through TOKENIZER_DIR there.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in _in_segments(frames, model_file):
            ids = [np.array(_numbers(parts), np.int32) for parts in texts]
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids})

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(encode, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the text decoded from them), for comparing
    tokenisations without storing them."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in _in_segments(frames, model_file):
            rows = []
            for parts in texts:
                ids = ",".join([p[0] for p in parts])
                decoded = b"".join([p[2] for p in parts])[1:]
                rows.append((sum([p[1] for p in parts]), _sha256(ids.encode()), _sha256(decoded)))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, base_dir, "documents"))


def encoded_corpus(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of the documents."""
    return encode_documents(docs)
