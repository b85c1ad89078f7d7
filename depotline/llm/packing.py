"""Documents packed into token sequences of fixed length, with little padding.

A document's tokens end with one separator. Documents longer than a sequence are
cut into full sequences and a rest. The rests, and all shorter documents, are
packed by first-fit decreasing: longest first, each into the first sequence with
room. The first sequence with room is found in a tournament tree over the free
space of all sequences, in a logarithmic number of steps. Packing runs in groups
of documents drawn by hash, so it is spread over the cluster and no group grows
with the corpus; a group wastes at most part of its last few sequences.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.sources.tables import read_table

LENGTH = 2048
SEPARATOR = 1
#: Markers in a text that are one token each, as in the byte_bpe_50k tokenizer.
MARKERS = {"<|endoftext|>": 50256}
#: Pieces packed together; a group's waste is a few sequences in about two thousand.
GROUP_PIECES = 4096
#: The split pattern that belongs to the byte_bpe_50k vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once. Between a visible character and a space before a letter, every token ends.
_CHUNK = 1 << 20
_SAFE_CUT = re.compile(r"(?<=\S)(?= [A-Za-z])")

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


@lru_cache(maxsize=1)
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose token bytes and ranks are listed in ``path``; one per worker process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=MARKERS)


def token_ids(text: str | None, bpe: tiktoken.Encoding, chunk: int = _CHUNK) -> np.ndarray:
    """Ids of the whole text and the separator, as little-endian unsigned 32-bit integers."""
    text, parts, start = text or "", [], 0
    while start < len(text):
        cut = _SAFE_CUT.search(text, start + chunk) if len(text) - start > chunk else None
        end = cut.start() if cut else len(text)
        parts.append(np.array(bpe.encode(text[start:end], allowed_special="all"), "<u4"))
        start = end
    return np.concatenate([*parts, np.array([SEPARATOR], "<u4")])


def cut_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, start, length, ids_crc32, doc_tokens, and ``ids`` if asked for."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), bpe)
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), *([piece] if with_ids else [])))
                if len(rows) >= 4096:
                    yield to_batch(rows)
                    rows = []
            if rows:
                yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
        kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; equal lengths go in the order given.

    ``room`` is a tournament tree: a leaf is the free space of a bin, an inner node the larger of its two children.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each. Sequences are numbered within groups, not gapless.

    ``pieces`` is read twice; store it first if it is costly.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        bins, own["offset"] = first_fit_decreasing(own["length"].to_numpy(), length)
        own["sequence_id"] = (int(key[0]) << 32) + bins
        return own[[*names, "sequence_id", "offset"]]

    names = pieces.columns
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    group = F.pmod(F.xxhash64("doc_id", "start", F.lit("pack")), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """One row per piece: doc_id, start and length in the document, ids_crc32, doc_tokens, sequence_id, offset.

    A null or empty text is its separator alone. Repeated rows are packed as often as they come.
    """
    return pack_pieces(cut_documents(docs, vocabulary, length).checkpoint(), length)


def token_sequences(docs: DataFrame, packed: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """sequence_id and ids of every sequence of ``packed``, for writing as training data; doc_id must be unique."""
    ids = cut_documents(docs, vocabulary, length, with_ids=True).select("doc_id", "start", "ids")
    piece = F.struct("offset", "ids")
    return (
        packed.select("doc_id", "start", "sequence_id", "offset").join(ids, ["doc_id", "start"])
        .groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("own"))
        .select("sequence_id", F.flatten("own.ids").alias("ids"))
    )


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table packed with the byte_bpe_50k vocabulary of ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, source_dir, "documents"), vocabulary)
