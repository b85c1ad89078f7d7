"""Words of UTF-8 text as 64-bit hashes, computed for whole blocks of documents at once in numpy.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
Blocks are bounded in bytes, so memory does not grow with the partition; a
document longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them; grown by doubling and kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHasher:
    """Hashes of any byte spans of one block, each in constant time, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n + 1)[:n], out=self.sums[1:])
        self.shift = powers(_BASE_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal bytes give equal hashes, wherever the span lies."""
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, start offset of each row and the end) of consecutive rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the number of words before it (with the total at the end)."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within a row, and the number of shingles before each row.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(firsts)
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(before[-1]) + np.repeat(firsts[:-1] - before[:-1], n)
    end = np.repeat(firsts[1:], n)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), before
