"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at
once on flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Most words in a shingle.
WIDEST = 8
#: Bytes of text hashed together.
BATCH_BYTES = 250_000

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 2**63, WIDEST, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
_powers = np.ones(1, np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.append(np.uint64(1), np.full(2 * n, _STEP)))
    return _powers


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``data`` (A-Z taken as a-z)."""
    codes = np.frombuffer(data.translate(_LOWER), np.uint8)
    inside = _IN_WORD[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    size = ends - starts
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    values = _BYTE[codes[inside]] * _powers_to(int(size.max()))[place]
    return mix64(np.add.reduceat(values, first) + size.astype(np.uint64)), starts


def _of_batch(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    hashes, starts = word_hashes(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    cuts = np.append(0, np.searchsorted(starts, ends)).tolist()
    joined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        joined += hashes[k : k + len(joined)] * _PLACE[k]
    joined = mix64(joined)
    for a, b in zip(cuts, cuts[1:]):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            yield mix64(np.array([(hashes[a:b] * _PLACE[: b - a]).sum() + np.uint64(b - a)]))
        else:
            yield joined[:0]


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, sorted.  A text with fewer words
    than a shingle is one shingle; a text without words has none."""
    batch, size = [], 0
    for text in texts:
        data = text.encode()
        if batch and size + len(data) > BATCH_BYTES:
            yield from _of_batch(batch, width)
            batch, size = [], 0
        batch.append(data)
        size += len(data)
    if batch:
        yield from _of_batch(batch, width)
