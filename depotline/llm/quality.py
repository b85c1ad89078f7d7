"""Quality rules for documents, with a verdict on the host that each document comes from.

Per document, five figures are taken from its whole text: words, code points in
words, symbols, repeated lines, and words inside five-word windows that occur
more than once. A document fails by its own figures when it is very short or
mostly repetition.

Hosts are then judged from all their documents. The share of failed documents of
a host is shrunk towards the share that is usual among hosts: a beta
distribution is fitted to the hosts' shares, and serves as the prior of each. A
host with few documents stays near the usual share however they fare, and a host
with many is judged by its own record. Documents of a host whose shrunk failure
rate passes ``HOST_LIMIT`` are rejected with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from depotline.llm.words import SpanHasher, shingle_hashes, text_blocks, word_spans
from depotline.operators.joins import broadcast_if_small
from depotline.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
#: A host goes when more than this share of its documents is expected to fail.
HOST_LIMIT = 0.5
SYMBOLS = "#*$%&|<>"
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
#: Bytes that begin a code point, white space apart.
_BEGINS = np.ones(256, bool)
_BEGINS[0x80:0xC0] = False
_BEGINS[[9, 10, 11, 12, 13, 32]] = False


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked positions in each row."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of keys dealt to rows: which occur more than once in their row, and which have an equal one before them."""
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def block_figures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The five figures for each row of a block."""
    starts, ends, firsts = word_spans(data, offsets)
    span_hash = SpanHasher(data)
    n_rows = len(offsets) - 1

    windows, before = shingle_hashes(span_hash(starts, ends), firsts, WINDOW)
    twice, _ = _repeats(windows, np.repeat(np.arange(n_rows), np.diff(before)))
    row = np.repeat(np.arange(n_rows), np.diff(before))
    at = np.flatnonzero(twice)
    first_word = at - before[row[at]] + firsts[row[at]]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, first_word, 1)
    np.add.at(covered, first_word + WINDOW, -1)

    newlines = np.flatnonzero(data == 10)
    line_start = np.union1d(offsets[:-1], newlines + 1)
    line_start = line_start[line_start < len(data)]
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    next_newline = np.append(newlines, len(data))[np.searchsorted(newlines, line_start)]
    line_end = np.minimum(next_newline, offsets[line_row + 1])
    inner = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, line_row = line_start[inner], line_end[inner], line_row[inner]
    _, again = _repeats(span_hash(line_start, line_end), line_row)
    return {
        "n_words": np.diff(firsts),
        "word_chars": _per_row(_BEGINS[data], offsets),
        "n_symbols": _per_row(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_row[again], minlength=n_rows),
        "n_repeat_words": _per_row(np.cumsum(covered[:-1]) > 0, firsts),
    }


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FIGURES]))
def text_figures(texts: pa.Array) -> pa.Array:
    """The five figures of each text; all zero for null."""
    blocks = [block_figures(data, offsets) for _, _, data, offsets in text_blocks(texts)]
    columns = [np.concatenate([b[name] for b in blocks] or [np.zeros(0)]).astype(np.int64) for name in FIGURES]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(FIGURES))


def fails_alone(figures: Column) -> Column:
    """Whether a document fails by its own figures."""
    n = figures["n_words"]
    return (n < MIN_WORDS) | (100 * figures["n_repeat_words"] > MAX_REPEATED_PCT * n)


def beta_prior(documents: int, failed: int, hosts: int, sum_of_squares: float) -> tuple[float, float]:
    """Parameters of the beta distribution of failure rates among hosts, by the method of moments.

    ``sum_of_squares`` is the sum over hosts of failed^2 / documents. The variance
    between hosts is what remains of the weighted variance of their rates when
    the variance expected from drawing documents is taken off. Without any such
    variance the prior is as strong as all documents together; one document
    failed and one kept are added so that neither parameter is zero.
    """
    rate = (failed + 1) / (documents + 2)
    if hosts < 2:
        return rate, 1 - rate
    noise = rate * (1 - rate)
    spread = (sum_of_squares - documents * rate * rate) / documents - noise * (hosts - 1) / documents
    strength = noise / spread - 1 if spread > 0 else documents
    strength = min(max(strength, 1.0), documents)
    return rate * strength, (1 - rate) * strength


def host_rates(scored: DataFrame) -> DataFrame:
    """Per source: documents, failed documents, and its failure rate after shrinking towards the usual one.

    ``scored`` has ``source`` and ``base_failed``. Documents without a source belong to no host.
    """
    hosts = (
        scored.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("base_failed").alias("failed"))
    )
    total = hosts.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum("failed"), F.lit(0)).alias("failed"),
        F.count(F.lit(1)).alias("hosts"),
        F.coalesce(F.sum(F.col("failed") * F.col("failed") / F.col("documents")), F.lit(0.0)).alias("squares"),
    ).first()
    a, b = beta_prior(total["documents"], total["failed"], total["hosts"], total["squares"])
    return hosts.withColumn("rate", (F.col("failed") + a) / (F.col("documents") + a + b))


def rejected_hosts(scored: DataFrame) -> DataFrame:
    """Sources whose shrunk failure rate is over ``HOST_LIMIT``, marked for broadcast when they are few."""
    hosts = host_rates(scored).where(F.col("rate") > HOST_LIMIT).select(F.col("source").alias("host"))
    return broadcast_if_small(hosts.checkpoint())


def judge_documents(docs: DataFrame) -> DataFrame:
    """Figures and verdict of each document: doc_id, the five figures, base_failed and kept.

    One row for each row of ``docs``, repeated rows included. A null text has no
    words and fails; a document without a source is judged by its own figures alone.
    """
    figures = docs.select("doc_id", "source", text_figures("text").alias("figures"))
    scored = figures.select(
        "doc_id", "source", "figures.*", fails_alone(F.col("figures")).alias("base_failed")
    ).checkpoint()  # narrow rows, read for the hosts and again for the documents
    hosts = rejected_hosts(scored)
    return scored.join(hosts, scored["source"] == hosts["host"], "left").select(
        "doc_id", *FIGURES, "base_failed", (~F.col("base_failed") & F.col("host").isNull()).alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass the rules and whose host does.

    Texts are read twice, once for the hosts and once to filter, and are never shuffled.
    """
    failed = fails_alone(text_figures("text"))
    hosts = rejected_hosts(docs.select("source", failed.alias("base_failed")))
    return docs.where(~failed).join(hosts, docs["source"] == hosts["host"], "left_anti")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures and verdict for every document of the ``documents`` table."""
    return judge_documents(read_table(spark, source_dir, "documents"))
