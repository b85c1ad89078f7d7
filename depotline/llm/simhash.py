"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles that differ in few bits.

Candidates are found by deletion variants. The 64 bits are cut into so few
segments that two fingerprints within the allowed distance differ by at most one
bit in at least one of them: with 4 bits, three segments. Every fingerprint is
indexed under each of its segments with each single bit left out. Two segments
that differ by at most one bit agree in the variant that leaves this bit out, so
an equality join on the variants meets every pair, and the full distance decides.
Equal fingerprints are one entry of the index, however many documents share them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from depotline.llm.components import components
from depotline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Hashes whose bits are counted at once.
_CHUNK = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned integer: each bit is set if most shingle hashes have it.

    A-Z count as a-z. Words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = np.array(hashes[i : i + _CHUNK], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of each row."""

    @F.arrow_udf(LongType())
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", of_texts("text").alias("fingerprint"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment; one of them differs by at most one bit in any pair within ``max_bits``."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each pair of different fingerprints (a, b) that differ by at most ``max_bits``, once.

    ``distinct`` has column fingerprint, without repeats. A pair can agree in many variants; only the first counts:
    that of the first segment with at most one differing bit, leaving out that bit or else the segment's lowest.
    """
    masks = [_signed(((1 << width) - 1) << first) for first, width in segments(max_bits)]
    variants = [
        F.struct(F.lit(64 * s + bit).cast("smallint").alias("variant"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed((mask & ~(1 << bit)) & ((1 << 64) - 1)))).alias("rest"))
        for s, ((first, width), mask) in enumerate(zip(segments(max_bits), masks))
        for bit in range(first, first + width)
    ]
    index = distinct.select("fingerprint", F.inline(F.array(*variants)))
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first_met = F.lit(False)
    none_before = F.lit(True)
    for s, ((first, width), mask) in enumerate(zip(segments(max_bits), masks)):
        here = differ.bitwiseAND(F.lit(mask))
        left_out = F.when(here == 0, F.lit(64 * s + first))
        for bit in range(first, first + width):
            left_out = left_out.when(here == F.lit(_signed(1 << bit)), F.lit(64 * s + bit))
        first_met = first_met | (none_before & F.coalesce(F.col("a.variant") == left_out, F.lit(False)))
        none_before = none_before & (F.bit_count(here) > 1)
    same_key = (F.col("a.variant") == F.col("b.variant")) & (F.col("a.rest") == F.col("b.rest"))
    near = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= max_bits)
    return a.join(b, same_key & near & first_met).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``docs``.

    Documents are linked when their fingerprints differ by at most ``max_bits``;
    component_id is the smallest doc_id reachable over links. Null texts count as
    empty, and empty ones are linked with each other. Rows that share a doc_id are
    one document. A null doc_id names no document: such a row joins a component but never names it.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    pairs = close_fingerprints(first.select("fingerprint"), max_bits)
    ids = first.where("first_id is not null")
    links = (
        pairs.join(ids.toDF("a", "first_a"), "a").join(ids.toDF("b", "first_b"), "b")
        .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    )
    found = components(links)
    classes = first.join(found, first["first_id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest doc_id; repeated rows stay once."""
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document of the ``documents`` table."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
