"""License notices in documents, found by diagonal voting, with DataFrame functions only.

Every pair of neighbouring words of a document is hashed and joined to the places
where license phrases have the same pair. A match votes for a diagonal: position
in the document less position in the phrase. A phrase that stands in the text
word for word has all its votes on one diagonal. Where words were added or left
out, the votes lie on neighbouring diagonals, which are merged; such a span is
then verified word by word against the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.operators.joins import broadcast_if_small
from depotline.sources.tables import read_table

#: Phrases that name a license outright: each place where their words stand consecutively counts.
EXACT_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings of common license texts and notices, which may stand with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
#: Diagonals this far apart are merged: as many words added or left out at one place.
MAX_SHIFT = 2
#: Share of a notice's word pairs that must vote, and of its words that the span must hold.
MIN_VOTES = 0.5
MIN_WORDS = 0.9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def phrase_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair of each phrase: pair, phrase, place, pairs (of the phrase), exact, label. Constant and small."""
    rows = []
    for exact, phrases in ((True, EXACT_PHRASES), (False, NOTICES)):
        for phrase, label in phrases.items():
            own = phrase.split()
            rows += [(a, b, phrase, k, len(own) - 1, exact, label) for k, (a, b) in enumerate(zip(own, own[1:]))]
    table = spark.createDataFrame(rows, "a string, b string, phrase string, place int, pairs int, exact boolean, label string")
    return table.select(F.xxhash64("a", "b").alias("pair"), "phrase", "place", "pairs", "exact", "label")


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and ``key``, 128 bits that name the text. Finds belong to texts, whatever the ids."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("key"))


def diagonals(docs: DataFrame) -> DataFrame:
    """Votes by text, phrase and diagonal; ``voted`` has one bit for each pair of the phrase."""
    own = words(F.col("text"))
    hashes = docs.select("key", own.alias("words")).select(
        "key", F.posexplode(F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))).alias("position", "pair"))
    votes = hashes.join(F.broadcast(phrase_pairs(docs.sparkSession)), "pair")
    return votes.groupBy("key", "phrase", "pairs", "exact", "label", (F.col("position") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("voted"))


def merged_spans(votes: DataFrame) -> DataFrame:
    """Spans of each notice: votes on neighbouring diagonals put together, if enough of its pairs voted."""
    line = Window.partitionBy("key", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > MAX_SHIFT, F.lit(True))
    numbered = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(line))
    return numbered.groupBy("key", "phrase", "pairs", "label", "span").agg(
        F.bit_or("voted").alias("voted"), F.min("diagonal").alias("first"), F.max("diagonal").alias("last")
    ).where(F.bit_count("voted") >= MIN_VOTES * F.col("pairs"))


def verified_labels(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """key, labels and score of texts where a span holds nearly all words of its notice, looked up in the text."""
    spans = broadcast_if_small(spans.select(F.col("key").alias("of"), "phrase", "pairs", "label", "first", "last").checkpoint())
    start = F.greatest(F.col("first"), F.lit(0))
    part = F.slice(words(F.col("text")), start + 1, F.col("last") + F.col("pairs") + 1 - start)
    wanted = F.array_distinct(F.split("phrase", " "))
    found = docs.select("key", "text").join(spans, F.col("key") == F.col("of")).select(
        "key", "label", (F.size(F.array_intersect(wanted, part)) / F.size(wanted)).alias("score"))
    return found.where(F.col("score") >= MIN_WORDS).groupBy("key").agg(
        F.collect_set("label").alias("more_labels"), F.max("score").alias("more_score"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of exact phrases; first_word and last_word are their
    smallest and largest start. ``labels`` adds those of verified notices, and
    ``score`` is the best share of a phrase's words found: 1 for exact phrases, 0
    without any. A null text has no words. Ids can be null or repeated.
    """
    docs = keyed(docs)
    votes = diagonals(docs).checkpoint()
    exact = votes.where(F.col("exact") & (F.bit_count("voted") == F.col("pairs"))).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_base"), F.min("diagonal").cast("bigint").alias("first_word"),
        F.max("diagonal").cast("bigint").alias("last_word"), F.collect_set("label").alias("base_labels"))
    more = verified_labels(docs, merged_spans(votes.where("not exact")))
    counted = docs.select("doc_id", "key", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    joined = counted.join(exact, "key", "left").join(more, "key", "left")
    none = F.array().cast("array<string>")
    base, added = F.coalesce("base_labels", none), F.coalesce("more_labels", none)
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, added)), ",").alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every text of the ``documents`` table."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
