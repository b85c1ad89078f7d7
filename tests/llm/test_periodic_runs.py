"""Runs of repeating words against plain definitions, on random sequences over few symbols."""

from __future__ import annotations

import random

import numpy as np
import pytest

from depotline.llm import periodic_runs as periodic


def _plain_lyndon(x: list[int]) -> list[int]:
    """The longest Lyndon word at i ends before the next place whose rest is lower than that of i."""
    return [next((j for j in range(i + 1, len(x)) if x[j:] < x[i:]), len(x)) - i for i in range(len(x))]


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    n = len(words)
    for q in range(1, n // periodic.LEAST_REPEATS + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            primitive = all(words[i : i + q] != words[i : i + d] * (q // d) for d in range(1, q) if q % d == 0)
            if length >= max(periodic.LEAST_WORDS, periodic.LEAST_REPEATS * q) and primitive:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive_words(rng: random.Random) -> list[str]:
    words = []
    while len(words) < rng.randint(0, 80):
        part = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
        words += part * rng.randint(1, 6) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("symbols", [1, 2, 3, 10])
def test_lyndon_lengths_follow_their_definition(symbols):
    rng = random.Random(symbols)
    for _ in range(400):
        x = [rng.randrange(symbols) for _ in range(rng.randint(0, 30))]
        assert periodic.lyndon_lengths(x) == _plain_lyndon(x)


def test_runs_and_collapsed_texts_follow_their_definition(spark):
    rng = random.Random(1)
    lists = [_repetitive_words(rng) for _ in range(600)]
    texts = [rng.choice([" ", "\n", "  \t"]).join(words) for words in lists]
    rows = periodic.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(len(r["runs"]) for r in rows) > 300
    for r in rows:
        words = lists[r["doc_id"]]
        expected = _plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == expected
        dropped = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_long_repetition_in_a_long_text():
    filler = [f"w{k}" for k in range(30000)]
    words = filler[:20000] + ["x", "y", "z"] * 5000 + filler[20000:]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    row, start, length, period = periodic.block_runs(data, np.array([0, len(data)]))
    assert (row.tolist(), start.tolist(), length.tolist(), period.tolist()) == ([0], [20000], [15000], [3])


def test_odd_rows(spark):
    odd = [(None, None, 1), (1, "", 1), (1, " \n", 1), (2, "no no no no no", 1), (2, "No no no no no no no", 1), (3, "é é " * 7, 1)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, runs int")
    rows = periodic.collapse_runs(docs).collect()
    assert [(r["doc_id"], len(r["runs"]), r["collapsed"]) for r in rows] == [
        (None, 0, ""), (1, 0, ""), (1, 0, ""), (2, 0, "no no no no no"), (2, 1, "No no"), (3, 1, "é é")]
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
