"""Scores from compression: held-out accuracy on invented text, and rows without much to judge."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from depotline.llm import compression_quality as quality

COLUMNS = "doc_id long, text string, source string"


def _text(rng: random.Random, good: bool) -> str:
    """Prose of invented words, or the same with signs after each word."""
    words = ["".join(rng.choice(["ba", "to", "ri", "len", "sa", "mo"]) for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(20, 400))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["%%%", "&&&", "***"]) for w in words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(7)
    rows = [(k, _text(rng, k % 3 > 0), "s") for k in range(600)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)], "doc_id long, quality int")
    return docs, labels


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    model = quality.fit_model(*quality.labelled_pieces(docs, labels, F.col("doc_id") < 400))
    scored = quality.score_documents(docs, model).join(labels, "doc_id").where("doc_id >= 400").collect()
    assert len(scored) == 200
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored) >= 195


def test_labels_of_other_documents_are_not_used(tables):
    docs, labels = tables
    flipped = labels.withColumn("quality", F.when(F.col("doc_id") >= 400, 1 - F.col("quality")).otherwise(F.col("quality")))
    may_learn = F.col("doc_id") < 400
    assert quality.labelled_pieces(docs, labels, may_learn) == quality.labelled_pieces(docs, flipped, may_learn)


def test_the_end_of_a_long_text_counts(tables):
    docs, labels = tables
    model = quality.fit_model(*quality.labelled_pieces(docs, labels, F.lit(True)))
    rng = random.Random(3)
    start = " ".join(_text(rng, True) for _ in range(20))
    both = model.scores(quality.pa.array([start, start + " ".join(_text(rng, False) for _ in range(200))]))
    assert both[0] > 0.5 > both[1]


def test_odd_rows_get_a_score(spark, tables):
    docs, labels = tables
    model = quality.fit_model(*quality.labelled_pieces(docs, labels, F.lit(True)))
    odd = [(None, None, None), (1, "", "s"), (1, "", "s"), (2, "é" * 5000, None), (3, "a", "s")]
    rows = quality.score_documents(spark.createDataFrame(odd, COLUMNS).withColumn("score", F.lit("x")), model).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    assert quality.score_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labelled", [0, 600])
def test_without_both_labels_every_text_gets_the_same_score(tables, labelled):
    docs, labels = tables
    pieces = quality.labelled_pieces(docs, labels.where(f"quality = 1 and doc_id < {labelled}"), F.lit(True))
    scores = quality.fit_model(*pieces).scores(quality.pa.array(["one text", "another %%%", None]))
    assert len(set(scores)) == 1 and 0 < scores[0] < 1
