"""Sorted integers in compact form (Elias-Fano), with searches for many values at once.

The lower bits of each value are stored as they are, the upper bits in unary: one
set bit per value, with a zero bit wherever the upper part grows by one. All parts
are flat arrays that can be written to a file and mapped into memory as they are.
"""

from __future__ import annotations

import numpy as np


class SortedIntegers:
    def __init__(self, values: np.ndarray):
        """``values``: unsigned 64-bit, not decreasing."""
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = max(0, (top // max(self.n, 1)).bit_length() - 1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.highest = int(high[-1]) if self.n else -1
        bits = np.zeros(-(-(self.n + self.highest + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.upper = np.packbits(bits).reshape(-1, 8)
        self.zeros_before = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
        width = max(1, -(-self.low_bits // 8))
        low = values & np.uint64((1 << self.low_bits) - 1)
        self.low = np.ascontiguousarray(low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])

    def _group_start(self, high: np.ndarray) -> np.ndarray:
        """Number of values whose upper part is below ``high``: the ones before the zero that opens its group."""
        start = np.zeros(len(high), np.int64)
        later = np.flatnonzero(high > 0)
        nth = high[later] - 1
        word = np.searchsorted(self.zeros_before, nth, side="right") - 1
        zeros = np.cumsum(1 - np.unpackbits(self.upper[word], axis=1), axis=1, dtype=np.int8)
        inside = (zeros <= (nth - self.zeros_before[word])[:, None]).sum(axis=1)
        start[later] = word * 64 + inside - nth
        return start

    def _lows(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.low.shape[1]] = self.low[at]
        return wide.view("<u8").ravel()

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        ones_before = np.arange(len(self.zeros_before)) * 64 - self.zeros_before
        word = np.searchsorted(ones_before, at, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.upper[word], axis=1), axis=1, dtype=np.int8)
        inside = (ones <= (at - ones_before[word])[:, None]).sum(axis=1)
        high = word * 64 + inside - at
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(at)

    def find(self, values: np.ndarray, between: tuple[np.ndarray, np.ndarray] | None = None, step: int = 1 << 17) -> np.ndarray:
        """Place of each value, or -1: successor search among the values that share its upper part.

        ``between`` limits the search for each value to the places from a first one up to, but not including, a last one.
        """
        found = np.full(len(values), -1, np.int64)
        for k in range(0, len(values) if self.n else 0, step):
            part = values[k : k + step]
            high = (part >> np.uint64(self.low_bits)).astype(np.int64)
            inside = np.flatnonzero(high <= self.highest)
            part, high = part[inside], high[inside]
            at, end = self._group_start(high), self._group_start(high + 1)
            if between:
                at, end = np.maximum(at, between[0][k + inside]), np.minimum(end, between[1][k + inside])
            low = part & np.uint64((1 << self.low_bits) - 1)
            while len(inside):  # halve what is left of each group
                some = at < end
                inside, at, end, low = inside[some], at[some], end[some], low[some]
                if not len(inside):
                    break
                middle = (at + end) // 2
                here = self._lows(middle)
                hit = here == low
                found[k + inside[hit]] = middle[hit]
                at, end = np.where(here < low, middle + 1, at), np.where(hit, at, np.where(here < low, end, middle))
        return found
