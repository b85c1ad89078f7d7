"""How the word use of document sources differs, within each language.

Each source of a language gives every common term of the language a probability,
from its count there with two added, in whole billionths. Two sources diverge by
(p - q)^2 / (p + q), summed over the terms.

A pair of sources shares few different values of that quotient: it depends only
on the two counts, and most terms are rare. So each source keeps, for each count,
the set of terms with that count as a bitmap. The number of terms with count a in
one source and b in the other is the number of bits that two bitmaps share, and
their quotient is taken once. Terms that a source lacks are those in none of its
bitmaps. Terms are dealt over shards and, in each, over blocks of ``BLOCK`` terms,
which bounds the bitmaps and the number of different counts they need.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.llm.words import SpanHasher, lower_ascii, text_blocks
from depotline.sources.tables import read_table

#: A term counts when so many documents of its language hold it.
LEAST_DOCUMENTS = 10
#: Terms that stand out in a source, at most so many of each.
TOP_TERMS = 10
ONE = 1_000_000_000
BLOCK = 64
#: (source, term) rows that one task compares, about.
SHARD_ROWS = 200_000

_IN_TERM = np.ones(256, bool)
_IN_TERM[:128] = [chr(c).isalpha() for c in range(128)]


def term_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of letters and other non-ASCII characters; none reaches into the next text."""
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut)))


def _block_counts(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """For each term and group of a block's texts: term, group, occurrences, and texts that hold it."""
    data = lower_ascii(data)
    starts, ends = term_spans(data, offsets)
    _, sample, term = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
    n = len(offsets) - 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    in_text, times = np.unique(term * n + text, return_counts=True)
    groups = int(group.max()) + 1
    pairs, pair = np.unique(in_text // n * groups + group[in_text % n], return_inverse=True)
    which = sample[pairs // groups]
    raw = data.tobytes()
    terms = [raw[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist())]
    return terms, pairs % groups, np.bincount(pair, times, len(pairs)).astype(np.int64), np.bincount(pair, minlength=len(pairs))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.select(["lang", "source"]).to_pandas()
        group = names.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
        first_row = pa.array(np.unique(group, return_index=True)[1])
        lang, source = batch["lang"].take(first_row), batch["source"].take(first_row)
        for first, last, data, offsets in text_blocks(batch["text"]):
            terms, of_group, count, documents = _block_counts(data, offsets, group[first:last])
            at = pa.array(of_group)
            yield pa.RecordBatch.from_arrays(
                [lang.take(at), source.take(at), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(count),
                 pa.array(documents)], names=["lang", "source", "term", "count", "documents"])


def common_term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, count, and lang_count (in the whole language) of terms that enough documents hold.

    ``is_first`` marks one row of each term. Texts are counted where they are read, so only one row per term,
    source and block of texts leaves a task.
    """
    counts = docs.mapInArrow(_partial_counts, "lang string, source string, term string, count long, documents long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")  # a row for each source
    return counts.withColumns({
        "lang_count": F.sum("count").over(of_term), "documents": F.sum("documents").over(of_term),
        "is_first": F.row_number().over(of_term.orderBy("source")) == 1,
    }).where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")


def _probability(count: str, total: str) -> Column:
    """1 + floor(ONE * (count + 2) / (total + 2 * terms)), in decimals wide enough for any count; null without terms."""
    return F.expr(f"1 + (cast({ONE} as decimal(10, 0)) * (cast({count} as decimal(20, 0)) + 2)) "
                  f"div nullif(cast({total} + 2 * terms as decimal(20, 0)), 0)")


def quotient(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)) of whole numbers up to ONE + 1, which 64 bits hold."""
    return (p - q) ** 2 // (p + q)


def block_divergence(source: np.ndarray, p: np.ndarray, bits: np.ndarray, absent: np.ndarray, terms: int) -> np.ndarray:
    """Sum of quotients over the terms of one block, for every pair of sources.

    For each source and count there is its probability and the bitmap of the terms with it. ``absent`` has each
    source's probability of a term that it lacks, and ``terms`` is the number of terms in the block.
    """
    n = len(absent)
    size = np.bitwise_count(bits).astype(np.int64)
    held = np.zeros(n, np.int64)
    np.add.at(held, source, size)
    # As if no term were in both sources; what that gets wrong is put right below.
    alone = np.zeros((n, n), np.int64)
    np.add.at(alone, source, size[:, None] * quotient(p[:, None], absent))
    out = alone + alone.T + (terms - held[:, None] - held) * quotient(absent[:, None], absent)
    step = max(1, (1 << 21) // len(bits))
    for first in range(0, len(bits), step):
        both = np.bitwise_count(bits[first : first + step, None] & bits)
        a, b = np.nonzero(both)
        times, a = both[a, b].astype(np.int64), a + first
        none_a, none_b = absent[source[a]], absent[source[b]]
        change = quotient(p[a], p[b]) - quotient(p[a], none_b) - quotient(none_a, p[b]) + quotient(none_a, none_b)
        np.add.at(out, (source[a], source[b]), times * change)
    return out


def _shard_divergence(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums over the terms of one shard, for every pair of its language's sources."""
    names = np.sort(sources["source"].to_numpy())
    absent = sources.set_index("source")["absent"].loc[names].to_numpy()
    out = np.zeros((len(names), len(names)), np.int64)
    if len(counts):
        # Terms of about the same frequency stand together.
        term = counts.groupby(["lang_count", "term"]).ngroup().to_numpy()
        source, count = np.searchsorted(names, counts["source"].to_numpy()), counts["count"].to_numpy()
        order = np.lexsort((count, source, term // BLOCK))
        term, source, count, p = term[order], source[order], count[order], counts["p"].to_numpy()[order]
        keys = np.column_stack([term // BLOCK, source, count])
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
        bits = np.bitwise_or.reduceat(np.uint64(1) << (term % BLOCK).astype(np.uint64), starts)
        blocks, n_terms = keys[starts, 0], int(term.max()) + 1
        for k in range(int(blocks[-1]) + 1):
            at = slice(*np.searchsorted(blocks, [k, k + 1]))
            out += block_divergence(source[starts][at], p[starts][at], bits[at], absent, min(BLOCK, n_terms - k * BLOCK))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else "", "source": names[a], "item": names[b], "value": out[a, b]})


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from each other one, and the terms that mark it out.

    Columns: lang, source, part, item, value, rank. In part ``pair`` the item is another source of the language
    and the value their divergence; in part ``term`` it is a term more likely in the source than in its language.
    Ranks go from the highest value on, ties by item. Null text, lang and source are empty ones; every source that
    occurs takes part, with or without terms. An empty table has no sources and gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = common_term_counts(docs).checkpoint()
    sums = counts.groupBy("lang", "source").agg(
        F.sum("count").alias("total"), F.count_if("is_first").alias("terms"), F.count(F.lit(1)).alias("rows"))
    sources = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0)
    of_lang = Window.partitionBy("lang")  # a row for each source
    sources = sources.withColumns({
        "terms": F.sum("terms").over(of_lang), "lang_total": F.sum("total").over(of_lang),
        "shards": F.floor(F.sum("rows").over(of_lang) / SHARD_ROWS) + 1,
    }).withColumn("absent", _probability("0", "total")).drop("rows").checkpoint()

    each = counts.join(sources, ["lang", "source"]).withColumns({
        "p": _probability("count", "total"), "shard": F.pmod(F.xxhash64("term"), "shards")})
    left = each.select("lang", "shard", "source", "term", "count", "lang_count", "p").groupBy("lang", "shard")
    right = sources.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), "source", "absent")
    sums = left.cogroup(right.groupBy("lang", "shard")).applyInPandas(
        _shard_divergence, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.select("lang", "source").join(others, "lang").where("source != item").join(
        sums, ["lang", "source", "item"], "left").fillna(0, ["value"])

    marked = each.withColumn("q", _probability("lang_count", "lang_total")).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [(pairs, "pair", F.lit(True)), (marked, "term", F.col("rank") <= TOP_TERMS)]
    pair, term = (
        rows.withColumn("rank", F.row_number().over(best)).where(kept).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for rows, part, kept in parts)
    return pair.unionAll(term)


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of the sources of the ``documents`` table and their marking terms."""
    return source_divergence(read_table(spark, source_dir, "documents"))
