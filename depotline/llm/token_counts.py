"""Token counts of documents under a unigram model, by dynamic programming over a shared trie.

A text is cut into pre-tokens: a run of white space with the word after it. Each pre-token is split into vocabulary pieces
so that the sum of the pieces' costs is lowest. Piece costs follow from the
vocabulary alone: the frequency of a piece is taken to fall with its rank (Zipf).

The distinct pre-tokens of a block of documents form a trie. The lowest cost up
to a node depends on the bytes on its path only, so it is computed once for all
pre-tokens that share this prefix, level by level for all nodes of a level at
once. The counts stored at the ends of the pre-tokens are then added up per
document. Prefixes and pieces are compared by 64-bit hashes.

Pre-tokens of more than ``LONGEST`` bytes, as in text without spaces, share hardly
more than their beginnings. They are split in the same way, but one at a time.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from depotline.llm.words import SpanHasher, text_blocks, word_spans
from depotline.sources.tables import read_table

#: Bytes of the longest pre-tokens in the trie.
LONGEST = 64
#: Bytes of a longer pre-token that are looked at together.
_STRETCH = 1 << 16
#: A cost is this many times a whole-number score, plus one for each piece: fewer pieces win a tie.
_STEP = 128


class Vocabulary:
    """Costs of pieces by hash. ``pieces`` are bytes in order of rank; every single byte must be one."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        starts = ends - [len(p) for p in pieces]
        hashes = SpanHasher(data)(starts, ends)
        order = np.argsort(hashes)
        ranks = np.arange(len(pieces)) + 1.0
        scores = np.round(1024 * np.log(ranks * np.sum(1 / ranks))).astype(np.int64)
        self.hashes, self.costs = hashes[order], (scores * _STEP + 1)[order]
        self.lengths = sorted({len(p) for p in pieces})
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def cost(self, hashes: np.ndarray) -> np.ndarray:
        """Cost of each piece, or a very high one for what is no piece."""
        found = np.full(len(hashes), 1 << 60, np.int64)
        likely = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        real = self.hashes[at] == hashes[likely]
        found[likely[real]] = self.costs[at[real]]
        return found


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file of base64 pieces and ranks; one per worker process."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return Vocabulary([piece for _, piece in ranked])


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every pre-token, and the number of them before each row; together they cover all bytes."""
    _, word_ends, _ = word_spans(data, offsets)
    cuts = np.union1d(word_ends, offsets)
    cuts = cuts[cuts <= len(data)]
    return cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], offsets)


def long_piece_count(vocabulary: Vocabulary, span_hash: SpanHasher, start: int, end: int) -> int:
    """Number of pieces in the cheapest split of one long pre-token."""
    longest = vocabulary.lengths[-1]
    best = [(0, 0)]  # lowest score and number of pieces up to the last places, the newest last
    for first in range(start, end, _STRETCH):
        last = min(first + _STRETCH, end)
        found = []
        for n in vocabulary.lengths:
            ends = np.arange(max(first + 1, start + n), last + 1)
            cost = vocabulary.cost(span_hash(ends - n, ends))
            real = np.flatnonzero(cost < 1 << 60)
            found.append(np.column_stack([ends[real], np.full(len(real), n), cost[real] // _STEP]))
        found = np.concatenate(found)
        found = found[np.argsort(found[:, 0], kind="stable")]
        cuts = np.searchsorted(found[:, 0], np.arange(first + 1, last + 2)).tolist()
        pieces = found[:, 1:].tolist()
        for a, b in zip(cuts, cuts[1:]):
            best.append(min((best[-n][0] + score, best[-n][1] + 1) for n, score in pieces[a:b]))
        best = best[-longest:]
    return best[-1][1]


def piece_counts(vocabulary: Vocabulary, span_hash: SpanHasher, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of pieces in the cheapest split of each distinct pre-token."""
    order = np.argsort(-lengths, kind="stable")  # those that reach a level come first
    starts, lengths = starts[order], lengths[order]
    node_of = np.zeros((lengths[0] + 1 if len(lengths) else 1, len(starts)), np.int32)  # level, pre-token -> node
    best = [np.zeros(1, np.int64)]
    counts = np.zeros(len(starts), np.int64)
    for level in range(1, len(node_of)):
        own = starts[: np.searchsorted(-lengths, -level, side="right")]
        _, example, nodes = np.unique(span_hash(own, own + level), return_index=True, return_inverse=True)
        node_of[level, : len(own)] = nodes
        end, cost = own[example] + level, np.full(len(example), 1 << 61, np.int64)
        for n in vocabulary.lengths:
            if n > level:
                break
            cost = np.minimum(cost, best[level - n][node_of[level - n, example]] + vocabulary.cost(span_hash(end - n, end)))
        best.append(cost)
        last = np.flatnonzero(lengths[: len(own)] == level)
        counts[last] = cost[nodes[last]] % _STEP
    result = np.empty_like(counts)
    result[order] = counts
    return result


def block_counts(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and pre-tokens of each row of a block."""
    starts, ends, firsts = pre_tokens(data, offsets)
    span_hash = SpanHasher(data)
    _, example, which = np.unique(span_hash(starts, ends), return_index=True, return_inverse=True)
    start, length = starts[example], (ends - starts)[example]
    counts, short = np.zeros(len(start), np.int64), length <= LONGEST
    counts[short] = piece_counts(vocabulary, span_hash, start[short], length[short])
    counts[~short] = [long_piece_count(vocabulary, span_hash, a, a + n) for a, n in zip(start[~short].tolist(), length[~short].tolist())]
    return np.diff(np.concatenate([[0], np.cumsum(counts[which])])[firsts]), np.diff(firsts)


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens, n_pre_tokens and n_bytes of each row of ``docs``; all zero for a null or empty text."""
    names = ("n_tokens", "n_pre_tokens", "n_bytes")

    @F.arrow_udf(StructType([StructField(n, LongType()) for n in names]))
    def counts_of(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(vocabulary_path)
        blocks = [(*block_counts(vocabulary, data, offsets), np.diff(offsets)) for _, _, data, offsets in text_blocks(texts, 8 << 20)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*blocks)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(names))

    return docs.select("doc_id", counts_of("text").alias("counts")).select("doc_id", "counts.*")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table with the byte_bpe_50k pieces of ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, source_dir, "documents"), path)
