"""Quality scores of documents from how well they compress like good and like bad text.

Two zstandard dictionaries are built from labelled documents, one from good and
one from bad ones. A text is compressed with each, in pieces, so that every part
of a long text meets the dictionary and not just its beginning. Bad text
compresses better with the bad dictionary; the difference of the two sizes over
their sum is the raw score. A logistic curve, fitted to pieces that no dictionary
has seen, turns it into the probability that the text is good. Repetitive text
shrinks to almost nothing with either dictionary, which leaves no difference to
see, so the curve also takes how far the text shrinks at all.

Labels are learnt from a bounded sample: at most ``SAMPLE_PIECES`` pieces of each
label, drawn by hash from all pieces of the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm.words import text_blocks
from depotline.operators.ranking import top_k_per_group
from depotline.sources.tables import read_table

#: Bytes that are compressed at a time.
PIECE = 1024
#: Labelled pieces of each label that the model learns from at most.
SAMPLE_PIECES = 8000
DICTIONARY_BYTES = 112 << 10
LEAST_PIECES = 40
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve's weights: size difference, shrinkage, constant."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being good. An empty text shows neither difference nor shrinkage."""
        measures = size_measures(texts, self.good, self.bad) if self.good else np.zeros((len(texts), 2))
        return _curve(measures, np.array(self.weights))


def _curve(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ weights[:-1] + weights[-1], -30, 30)))


def _compressed_size(dictionary: bytes):
    """Function from bytes to their compressed size with ``dictionary``, less what an empty text takes."""
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(
        level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False).compress
    frame = len(compress(b""))
    return lambda piece: len(compress(piece)) - frame


def size_measures(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Two numbers for the whole of each text, both 0 if it is empty.

    First (size with the bad dictionary - size with the good one) / their sum, then the logarithm of the
    share of its bytes that compression leaves.
    """
    good_size, bad_size = _compressed_size(good), _compressed_size(bad)
    sizes = np.zeros((len(texts), 3))
    for first, _, data, offsets in text_blocks(texts):
        raw = data.tobytes()
        for k in range(len(offsets) - 1):
            end = int(offsets[k + 1])
            pieces = [raw[start : min(start + PIECE, end)] for start in range(int(offsets[k]), end, PIECE)]
            sizes[first + k] = sum(map(bad_size, pieces)), sum(map(good_size, pieces)), end - offsets[k]
    as_bad, as_good, plain = sizes.T
    both = as_bad + as_good
    # A few bytes on each side keep very short texts near the middle.
    return np.column_stack([(as_bad - as_good) / np.maximum(both, 1), np.log((both + 20) / (2 * plain + 20))])


def fit_curve(measures: np.ndarray, good: np.ndarray, steps: int = 40) -> tuple[float, ...]:
    """Weights of the logistic curve, by Newton's method with a slight pull towards a flat one.

    Both labels weigh the same, whatever their numbers, so a score of 0.5 lies between the two kinds of text.
    """
    x = np.column_stack([measures, np.ones(len(measures))])
    each = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1)) * len(good)
    weights, pull = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(steps):
        p = _curve(measures, weights)
        curvature = (x * (each * p * (1 - p))[:, None]).T @ x + pull
        weights = weights - np.linalg.solve(curvature, x.T @ (each * (p - good)) + pull @ weights)
    return tuple(weights.tolist())


def fit_model(good: list[str], bad: list[str]) -> QualityModel:
    """Learn from pieces of good and bad text: three of four go into the dictionaries, the rest place the curve.

    Dictionaries need some material (``LEAST_PIECES`` of each kind). With less, nothing can be told apart, and
    every text gets the share of good pieces.
    """
    if min(len(good), len(bad)) < LEAST_PIECES:
        share = (len(good) + 1) / (len(good) + len(bad) + 2)
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))))
    dictionaries = [_dictionary([p.encode() for k, p in enumerate(pieces) if k % 4]) for pieces in (good, bad)]
    unseen = pa.array(good[::4] + bad[::4])
    return QualityModel(*dictionaries, fit_curve(size_measures(unseen, *dictionaries), np.arange(len(unseen)) < len(good[::4])))


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary; where the pieces are too alike to train on, their own text serves as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def labelled_pieces(docs: DataFrame, labels: DataFrame, may_learn: Column) -> tuple[list[str], list[str]]:
    """A bounded sample of pieces of good and of bad documents, among those for which ``may_learn`` holds.

    ``may_learn`` is a condition on ``doc_id``. Pieces are drawn by hash from whole texts, so each part of a
    text is as likely as any other. Rows of ``docs`` that share an id count as one document.
    """
    known = labels.where(F.col("quality").isin(0, 1) & may_learn).select("doc_id", "quality").distinct()
    lengths = docs.where(may_learn & (F.length("text") > 0)).select("doc_id", F.length("text").alias("length"))
    starts = lengths.join(known, "doc_id").select(
        "quality", "doc_id", F.explode(F.expr(f"sequence(1, length, {PIECE})")).alias("start")).distinct()
    drawn = top_k_per_group(starts, ["quality"], [F.xxhash64("doc_id", "start"), F.col("doc_id"), F.col("start")], SAMPLE_PIECES)
    # At most SAMPLE_PIECES rows of each label, so they can be sent to where the texts are.
    pieces = docs.select("doc_id", "text").join(F.broadcast(drawn.drop("rank")), "doc_id").groupBy(
        "quality", "doc_id", "start").agg(F.max(F.substring("text", F.col("start"), F.lit(PIECE))).alias("piece"))
    rows = pieces.where(F.length("piece") > 0).orderBy("doc_id", "start").collect()
    return tuple([r["piece"] for r in rows if r["quality"] == q] for q in (1, 0))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, repeated rows included; a null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.select("doc_id", score("text").alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of them, by id, is never learnt from and marked as held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_model(*labelled_pieces(docs, labels, ~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
