"""Divergence of sources against a plain programme over all terms, on small invented corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from depotline.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, value string"


def _plain(rows: list[tuple]) -> set[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= divergence.LEAST_DOCUMENTS]
        whole = sum((counts[lang, s] for s in names), Counter())

        def p_of(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: p_of(counts[lang, s]) for s in names}, p_of(whole)
        for s in names:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in names - {s}]
            terms = [((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, divergence.TOP_TERMS)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)}
    return out


def _corpus(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [rng.choice(["ba", "É", "zu", "Ko"]) + "x" * k for k in range(150)]
    rows = []
    for k in range(n):
        some = rng.choices(words, weights=[1 / (1 + j) for j in range(150)], k=rng.randint(0, 60))
        rows.append((k, rng.choice([" ", "1", "--"]).join(some), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "é", None]), "x"))
    return rows


@pytest.mark.parametrize("seed,shard_rows", [(1, 200_000), (2, 60)])
def test_all_rows_match_a_plain_programme(spark, monkeypatch, seed, shard_rows):
    monkeypatch.setattr(divergence, "SHARD_ROWS", shard_rows)
    rows = _corpus(seed, 400)
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, COLUMNS)).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows)


def test_odd_rows(spark):
    # One language without any common term, and sources without any text.
    rows = [(1, None, "de", "a", "x"), (2, "", "de", "b", "x"), (3, "selten", None, None, "x"), (3, "selten", None, None, "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = {tuple(r) for r in divergence.source_divergence(docs).collect()}
    assert got == {("de", "a", "pair", "b", 0, 1), ("de", "b", "pair", "a", 0, 1)} == _plain(rows)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_terms_do_not_run_on_into_the_next_text():
    data = np.frombuffer("abcäü d1e".encode(), np.uint8)
    starts, ends = divergence.term_spans(data, np.array([0, 2, len(data)]))
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == ["ab", "cäü", "d", "e"]
