"""Runs of repeating words in documents, and the documents with each run cut to its first repetition.

A run is a stretch of words that repeats with some period, at least ``LEAST_REPEATS``
times and over at least ``LEAST_WORDS`` words, and that no neighbouring word
extends. Every run contains a Lyndon word of its period's length that is the
longest one to begin at its place, in the ordinary or in the reversed order of
words. So it is enough to look at the longest Lyndon word at each place
(``lyndon_lengths``), under both orders, and to see how far its period reaches to
the left and right.

``lyndon_lengths`` is the first phase of Baier's suffix sorting: suffixes are put
into ever finer groups, the highest group first, and the group in which a suffix
ends up tells its longest Lyndon word. The reach of a period comes from names
that equal substrings of 1, 2, 4, ... words share.

Three words in a row inside a run occur at least three times in it. Stretches
without such triples hold no run and are left out beforehand, which is most text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from depotline.llm.words import SpanHasher, shingle_hashes, text_blocks, word_spans

LEAST_WORDS = 6
LEAST_REPEATS = 4

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RESULT = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place; the end counts as lower than any symbol.

    Groups are taken from the highest to the lowest. The places of the taken group extend the Lyndon words of
    the places before them: of each, the nearest earlier place in a lower group, which moves to a new group just
    above its old one. Of several such places in one group, those extended more often go higher.
    """
    symbol_at = sorted(set(symbols))
    number = {s: g for g, s in enumerate(symbol_at)}
    group = [number[s] for s in symbols]
    members: list[list[int]] = [[] for _ in symbol_at]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(symbol_at)
    below = list(range(-1, len(symbol_at) - 1))
    above = list(range(1, len(symbol_at) + 1))
    above[-1:] = [-1]
    unknown = -2
    before = [unknown] * len(symbols)  # nearest earlier place in a lower group, of places in groups already taken
    out = [0] * len(symbols)
    g = len(symbol_at) - 1
    while g >= 0:
        size = length[g]
        extended: list[list[int]] = []  # [place, how often], places ascending
        for i in members[g]:
            if group[i] != g:
                continue  # has moved to a higher group since
            out[i] = size
            j = i - 1
            while j >= 0 and before[j] != unknown:
                j = before[j]
            before[i] = j
            if j >= 0:
                if extended and extended[-1][0] == j:
                    extended[-1][1] += 1
                else:
                    extended.append([j, 1])
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in extended:
            moves.setdefault((-times, group[j]), []).append(j)
        for times, old in sorted(moves) if len(moves) > 1 else moves:
            new = len(length)
            places = moves[times, old]
            members.append(places)
            length.append(length[old] - times * size)
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper >= 0:
                below[upper] = new
            for j in places:
                group[j] = new
        g = below[g]
    return out


class SharedReach:
    """How far two places of a sequence agree, to the right and to the left, for many pairs at once."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
        while 1 << len(self.names) <= longest:
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            second = np.full(len(last), -1)
            second[:-half] = last[half:]
            self.names.append(np.unique(last * (len(last) + 1) + second + 1, return_inverse=True)[1].astype(np.int64))

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from ``a`` and ``b`` on; both lie within the sequence."""
        reach = np.zeros(len(a), np.int64)
        last = len(self.names[0]) - 1
        for k in range(len(self.names) - 1, -1, -1):
            at_a, at_b = a + reach, b + reach
            inside = np.maximum(at_a, at_b) <= last
            same = inside & (self.names[k][np.minimum(at_a, last)] == self.names[k][np.minimum(at_b, last)])
            reach += same.astype(np.int64) << k
        return reach

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols before ``a`` and ``b``."""
        reach = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            at_a, at_b = a - reach - (1 << k), b - reach - (1 << k)
            inside = np.minimum(at_a, at_b) >= 0
            same = inside & (self.names[k][np.maximum(at_a, 0)] == self.names[k][np.maximum(at_b, 0)])
            reach += same.astype(np.int64) << k
        return reach


def runs_of(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run within the stretches that ``bounds`` cuts ``symbols`` into.

    Each stretch is followed by a symbol of its own, so no period reaches over its end.
    """
    if len(bounds) < 2:
        return (np.zeros(0, np.int64),) * 3
    ranks = np.unique(symbols, return_inverse=True)[1]
    sizes = np.diff(bounds)
    lengths = np.zeros((2, len(symbols)), np.int64)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        part = ranks[first:last].tolist()
        lengths[0, first:last] = lyndon_lengths(part)
        lengths[1, first:last] = lyndon_lengths([-s for s in part])
    shift = np.repeat(np.arange(len(sizes)), sizes)  # one closing symbol for each earlier stretch
    place = np.arange(len(symbols)) + shift
    closed = np.zeros(len(symbols) + len(sizes), np.int64)
    closed[place] = ranks
    closed[bounds[1:] + np.arange(len(sizes))] = len(symbols) + np.arange(len(sizes))
    reach = SharedReach(closed, int(sizes.max()))
    period = lengths.ravel()
    at = np.concatenate([place, place])
    begins = at - reach.left(at, at + period)
    total = at + period + reach.right(at, at + period) - begins
    good = (total >= LEAST_REPEATS * period) & (total >= LEAST_WORDS)
    back = np.concatenate([shift, shift])
    found = np.unique(np.column_stack([begins - back, total, period])[good], axis=0)
    return found[:, 0], found[:, 1], found[:, 2]


def repetitive_stretches(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word, and word after the last, of the stretches that can hold runs.

    In a run, each triple of neighbouring words occurs at least three times, so runs lie within unbroken
    series of such triples. A word that extended a run over the end of its series would belong to one more.
    """
    triples, before = shingle_hashes(words, firsts, 3)
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(before))
    order = np.lexsort((triples, row))
    new = np.ones(len(order), bool)
    new[1:] = (triples[order][1:] != triples[order][:-1]) | (row[order][1:] != row[order][:-1])
    kind = np.cumsum(new) - 1
    often = np.zeros(len(order) + 1, bool)
    often[order] = np.bincount(kind)[kind] >= 3 if len(order) else False
    start = np.flatnonzero(often[:-1] & ~np.concatenate([[False], often[:-2] & (row[1:] == row[:-1])])) if len(order) else np.zeros(0, int)
    end = np.flatnonzero(often[:-1] & ~np.concatenate([often[1:-1] & (row[1:] == row[:-1]), [False]])) if len(order) else start
    long = end - start + 3 >= LEAST_WORDS
    start, end = start[long], end[long]
    offset = firsts[row[start]] - before[row[start]]
    return start + offset, end + offset + 3


def block_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start (word number in the row), length and period of all runs of a block of texts, by row and start."""
    starts, ends, firsts = word_spans(data, offsets)
    words = SpanHasher(data)(starts, ends)
    first, last = repetitive_stretches(words, firsts)
    sizes = last - first
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], sizes)  # stretches can share words
    start, length, period = runs_of(words[source], bounds)
    start = source[start] if len(start) else start
    row = np.searchsorted(firsts, start, side="right") - 1
    order = np.lexsort((period, start))
    return row[order], (start - firsts[row])[order], length[order], period[order]


def _without(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """Words of ``text`` joined by one space, less those that a run contains after its first period."""
    words = text.split()  # bytes split at ASCII white space only
    if len(start):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


@F.arrow_udf(_RESULT)
def collapse_text(texts: pa.Array) -> pa.Array:
    """Runs of each text, by start and period, and the text without their repetitions."""
    counts, found, collapsed = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)], []
    for _, _, data, offsets in text_blocks(texts):
        row, *runs = block_runs(data, offsets)
        n = len(offsets) - 1
        cuts = np.searchsorted(row, np.arange(n + 1))
        counts.append(np.diff(cuts))
        found.append(np.column_stack(runs))
        raw = data.tobytes()
        collapsed += [
            _without(raw[offsets[k] : offsets[k + 1]], *(r[cuts[k] : cuts[k + 1]] for r in runs)) for k in range(n)]
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    columns = [pa.array(c) for c in np.concatenate(found).T]
    runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names=_RUN.names))
    return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period, in words) and collapsed text of every row, repeated rows included.

    A null text has no words: no runs, and an empty collapsed text.
    """
    return docs.select("doc_id", collapse_text("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
