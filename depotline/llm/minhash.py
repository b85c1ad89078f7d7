"""Document fingerprints by MinHash, and near duplicates found through them.

A text is a set of shingles of five words. For each of 128 hash permutations the
fingerprint keeps the smallest value over the shingles. Two texts agree in any
one place with the probability of their Jaccard similarity, so the share of
places that agree estimates it.

Near duplicates are searched by bands: texts that agree in all places of a band
meet in a Spark join, and the similarity of the shingle sets of those that share
at least two bands is then verified. Texts are compressed before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType

from depotline.llm.components import components
from depotline.llm.stored import stored
from depotline.llm.words import SpanHasher, shingle_hashes, text_blocks, word_spans
from depotline.sources.tables import read_table

SHINGLE_WORDS = 5
PLACES = 128
#: Bands of five places, and how many of the 25 a pair must share to be compared. With similarity 0.8 it does so with
#: probability 0.9993, with similarity 0.3 with 0.002.
BAND_PLACES = 5
SHARED_BANDS = 2
SIMILARITY = 0.8
#: Different leaders that a group of texts sharing all bands is compared with.
LEADERS = 3
#: Bits of a text's sketch, in words of 64. With fewer, more texts that are not similar have to be compared in full.
SKETCH_WORDS = 32
#: Text hashed at once. Hashing takes some 50 times as much memory, which Python workers keep.
BLOCK_BYTES = 128 << 10
#: Texts that a Python worker gets at once.
BATCH_ROWS = 1000

_RANDOM = np.random.default_rng(20_240_601)
_FACTORS = _RANDOM.integers(0, 1 << 31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PLACES, dtype=np.uint32)


def block_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block and the number of them before each row."""
    starts, ends, firsts = word_spans(data, offsets)
    return shingle_hashes(SpanHasher(data)(starts, ends), firsts, SHINGLE_WORDS)


def signatures(texts: pa.Array) -> np.ndarray:
    """Fingerprint of each text: (text, place) of 16 bits. Texts without words all have the same."""
    found = np.full((len(texts), PLACES), 0xFFFFFFFF, np.uint32)
    for first, last, data, offsets in text_blocks(texts, BLOCK_BYTES):
        hashes, before = block_shingles(data, offsets)
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        some = np.flatnonzero(np.diff(before))
        if len(some):
            for place, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                found[first + some, place] = np.minimum.reduceat(low * factor + shift, before[some])
    return (found * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def _bytes(signature: np.ndarray) -> list[bytes]:
    return [row.astype(">u2").tobytes() for row in signature]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of places in which the fingerprints of two lists of texts agree."""
    return (a == b).mean(axis=1)


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor().compress
    return pa.array([pack((t.as_py() or "").encode()) for t in texts], pa.binary())


def _unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def in_ranges(docs: DataFrame, ranges: int, classes: DataFrame | None = None) -> DataFrame:
    """Whole documents dealt to ranges of doc_id and sorted within, each with the first document of the next range.

    Columns: doc_id, packed (the compressed text), guest, digest, class_id. The range after the last is the first. Range
    limits are ids of documents, so each range begins with a known one, and only
    the limits reach the driver. The rows of ``classes`` (doc_id, digest, class_id) come first in
    the range of their document; they have no text, and documents have no digest.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    shares = [k / ranges for k in range(ranges)]
    limits = docs.agg(F.percentile_approx(key, shares, F.lit(100 * ranges)).alias("limits"), F.min(key).alias("least")).first()
    limits = np.unique([limits["least"] or 0, *(limits["limits"] or [])]).astype(np.int64)
    n = len(limits)

    @F.arrow_udf(ArrayType(IntegerType()))
    def places(ids: pa.Array) -> pa.Array:
        """The range of a document, and after it the range that it is a guest of, if any."""
        ids = ids.to_numpy(zero_copy_only=False)
        home = np.maximum(np.searchsorted(limits, ids, side="right") - 1, 0)
        return pa.array([[h, (h - 1) % n] if limits[h] == i else [h] for h, i in zip(home.tolist(), ids.tolist())], pa.list_(pa.int32()))

    # Compressing and dealing stand in one select, so that one Python worker does both.
    rows = docs.select("doc_id", _packed("text").alias("packed"), F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("bigint").alias("class_id"),
                       key.alias("key"), places(key).alias("places"))
    if classes is not None:
        rows = rows.union(classes.select("doc_id", F.lit(None), "digest", "class_id", key, places(key)))
    dealt = rows.select("*", F.posexplode("places").alias("guest", "range")).repartitionById(n, F.col("range"))
    dealt = dealt.sortWithinPartitions(F.col("digest").isNull(), "guest", "key", F.xxhash64("packed"))
    return dealt.select("doc_id", "packed", "guest", "digest", "class_id")


def edited(text: str, next_text: str) -> str:
    """The text with its last quarter replaced by the beginning of the next."""
    n = len(text) // 4
    return text[: len(text) - n] + next_text[:n]


def fingerprint_documents(docs: DataFrame, ranges: int | None = None, classes: DataFrame | None = None) -> DataFrame:
    """Fingerprints of each document and of its text with the last quarter replaced by the start of the next document's.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited text and to the next
    document, and class_id, taken from ``classes`` (see ``document_classes``) or null. The next document is that with the next higher doc_id; after the
    last comes the first. Repeated rows follow each other. Null texts are empty,
    and a null doc_id comes first. Texts are shuffled once. The result is stored at once, so that
    Python workers get only ``BATCH_ROWS`` texts at a time, whatever the session's setting.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double, class_id bigint")

    def parts(batches: Iterator[pa.RecordBatch], known: dict[bytes, int]) -> Iterator[list[tuple]]:
        """Consecutive documents of a range, about a block of text at a time; each part begins with the last of the one before.

        The classes of the range's texts, which come before them, are added to ``known``.
        """
        part, size = [], 0
        for batch in batches:
            named = batch.filter(pc.is_valid(batch["digest"]))
            known.update(zip(named["digest"].to_pylist(), named["class_id"].to_pylist()))
            batch = batch.filter(pc.is_null(batch["digest"]))
            for doc_id, packed, guest in zip(batch["doc_id"].to_pylist(), batch["packed"], batch["guest"].to_pylist()):
                if part and part[-1][2]:
                    break  # more rows with the id of the first guest
                part.append((doc_id, _unpack(packed.as_py()).decode(), guest))
                size += len(part[-1][1])
                if size > BLOCK_BYTES and len(part) > 1:
                    yield part
                    part, size = part[-1:], 0
        if len(part) > 1:
            yield part

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for part in parts(batches, known):
            texts = [text for _, text, _ in part]
            changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
            own, other = signatures(pa.array(texts, pa.string())), signatures(pa.array(changed, pa.string()))
            columns = [
                [i for i, _, _ in part[:-1]], [len(t) for t in texts[:-1]],
                [hashlib.sha256(t.encode()).digest() for t in changed], _bytes(own[:-1]), _bytes(other),
                likeness(own[:-1], other), likeness(own[:-1], own[1:]),
                [known.get(hashlib.sha256(t.encode()).digest()) for t in texts[:-1]],
            ]
            kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 3, pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in schema.split(", ")])

    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(in_ranges(docs, ranges, classes).mapInArrow(compare, schema), BATCH_ROWS)
    return found.select(*[F.lower(F.hex(c)).alias(c) if kind == "binary" else c for c, kind in found.dtypes])


@F.arrow_udf(ArrayType(LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    found = signatures(texts)
    n = PLACES // BAND_PLACES
    parts = found[:, : n * BAND_PLACES].reshape(len(found), n, BAND_PLACES).astype(np.int64)
    keys = np.zeros((len(found), n), np.int64)
    for k in range(BAND_PLACES):
        keys = keys * np.int64(1_000_003) + parts[:, :, k]
    return pa.array(list(keys * 64 + np.arange(n)), pa.list_(pa.int64()))


def _shingle_sets(packed: pa.Array, at_once: int = 256) -> Iterator[np.ndarray]:
    """The different shingles of each compressed text; only some texts are unpacked at a time."""
    for k in range(0, len(packed), at_once):
        texts = pa.array([_unpack(p.as_py()) for p in packed[k : k + at_once]], pa.large_string())
        for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES):
            hashes, before = block_shingles(data, offsets)
            yield from (np.unique(hashes[a:b]) for a, b in zip(before, before[1:]))


@F.arrow_udf(DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingle sets of two compressed texts."""
    found = []
    for x, y in zip(_shingle_sets(a), _shingle_sets(b)):
        common = len(np.intersect1d(x, y, assume_unique=True))
        found.append(common / max(1, len(x) + len(y) - common))
    return pa.array(found, pa.float64())


@F.arrow_udf(ArrayType(LongType()))
def _sketch(packed: pa.Array) -> pa.Array:
    """Number of different shingles of a compressed text, then one bit for every value that their hashes take modulo the sketch's length."""
    found = np.zeros((len(packed), 1 + SKETCH_WORDS), np.int64)
    for row, shingles in zip(found, _shingle_sets(packed)):
        bits = np.zeros(64 * SKETCH_WORDS, bool)
        bits[shingles % np.uint64(len(bits))] = True
        row[0], row[1:] = len(shingles), np.packbits(bits).view(np.int64)
    return pa.array(list(found), pa.list_(pa.int64()))


def pairs_between_classes(placed: DataFrame, own: DataFrame, similarity: float) -> DataFrame:
    """band, a, b: texts of different classes that share a band and may be similar.

    ``placed`` lists band, node and class, ``own`` node and the compressed text. A bit that only one of two sketches has comes from a
    shingle that only one of the texts has. If such bits alone outnumber the differences that ``similarity`` allows, the join leaves the
    pair out. So no similar pair is lost, and texts that merely have a passage in common are not listed pair by pair.
    """
    words = [f"word_{k}" for k in range(SKETCH_WORDS)]
    sketches = own.join(placed.select("node").distinct(), "node", "left_semi").select("node", _sketch("packed").alias("sketch"))
    parts = [F.coalesce(F.col("sketch")[k], F.lit(0)).alias(name) for k, name in enumerate(["shingles", *words])]
    rows = stored(placed.join(stored(sketches, BATCH_ROWS).select("node", *parts), "node"))
    a, b = rows.alias("a"), rows.alias("b")
    differing = reduce(add, [F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in words])
    allowed = (F.col("a.shingles") + F.col("b.shingles")) * F.lit((1 - similarity) / (1 + similarity)) + F.lit(1e-6)
    near = (F.col("a.band") == F.col("b.band")) & (F.col("a.class") < F.col("b.class")) & (differing <= allowed)
    return a.join(b, near).select("a.band", F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _similar(met: DataFrame, own: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that ``met`` lists for at least two bands and whose texts, listed in ``own`` (node, packed), are that similar."""
    pairs = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count_distinct("band").alias("bands"))
    both = pairs.where(F.col("bands") >= SHARED_BANDS).select("a", "b").join(own.toDF("a", "own_a"), "a").join(own.toDF("b", "own_b"), "b")
    return both.where(_similarity("own_a", "own_b") >= similarity).select("a", "b")


def _with_digest(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """digest (SHA-256) and class_id of each different text; class_id is the smallest doc_id reachable over near-duplicate links.

    Texts that agree in two bands are linked if they share at least ``similarity``
    of their shingles. First each text is compared with one leader of every band, the
    text that meets most others: in a group of near copies that is the one they were made from.
    This joins large groups in a linear number of comparisons.
    Then texts that still are in different classes but share bands are compared,
    so no link between classes is missed.

    Equal texts are one class, null counts as empty, and texts without words are
    near nothing else. A null doc_id never names a class; a class of such rows alone has none.
    """
    docs = _with_digest(docs)
    bands = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), _bands("text"))
    texts = docs.select("doc_id", "digest", bands.alias("bands")).groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), BATCH_ROWS)  # stored, so that the numbers stay

    keys = texts.select("node", F.explode("bands").alias("band"))
    shared = stored(keys.join(keys.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "band"))
    often = stored(shared.groupBy("node").agg(F.count(F.lit(1)).alias("bands"), F.sum("texts").alias("others")).where(F.col("bands") >= SHARED_BANDS))
    turn = F.xxhash64("node", F.pmod("band", F.lit(LEADERS)))
    met = shared.select("band", "node").join(often.select("node", "others"), "node")
    leaders = met.groupBy("band").agg(F.max_by("node", F.struct("others", turn)).alias("leader"))
    met = stored(met.join(leaders, "band").select("band", "node", "leader"))
    wanted = texts.join(often.select("node"), "node").select("node", "first_id", F.col("digest").alias("of"))
    packed = docs.select("doc_id", "digest", _packed("text").alias("packed"))
    own = packed.join(wanted, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    own = stored(own.select("node", "packed").dropDuplicates(["node"]), BATCH_ROWS)

    links = stored(_similar(met.where("node != leader").select("band", F.col("node").alias("a"), F.col("leader").alias("b")), own, similarity), BATCH_ROWS)
    placed = met.join(components(links), "node", "left").select("band", "node", F.coalesce("component", "node").alias("class"))
    split = placed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    placed = stored(placed.join(split.select("band"), "band", "left_semi"))
    links = links.union(stored(_similar(pairs_between_classes(placed, own, similarity), own, similarity), BATCH_ROWS))

    classes = texts.join(components(links), "node", "left").select("digest", "first_id", F.coalesce("component", "node").alias("class"))
    names = classes.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return classes.join(names, "class").select("digest", "class_id")


def document_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, digest of the text and class_id of each row, as ``text_classes`` finds them."""
    return _with_digest(docs).select("doc_id", "digest").join(text_classes(docs, similarity), "digest").select("doc_id", "digest", "class_id")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of each row, as ``text_classes`` finds them."""
    return document_classes(docs, similarity).drop("digest")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text of the ``documents`` table, compared with an edited text and the next document, and its class of near duplicates."""
    docs = read_table(spark, source_dir, "documents")
    return fingerprint_documents(docs, classes=stored(document_classes(docs)))
