"""N-gram scores against plain counts, and the compact integer lists against sorted arrays."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from depotline.llm import ngram_model as lm
from depotline.llm.elias_fano import SortedIntegers


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1)), max_size=300), st.lists(st.integers(0, 60), max_size=30))
def test_sorted_integers(values, others):
    values = np.unique(np.array(values, np.uint64))
    kept = SortedIntegers(values)
    assert (kept[np.arange(len(values))] == values).all()
    asked = np.concatenate([values, np.array(others, np.uint64)])
    places = {int(v): i for i, v in enumerate(values)}
    assert kept.find(asked).tolist() == [places.get(int(v), -1) for v in asked]
    first = np.arange(len(asked)) % (len(values) + 1)
    last = np.minimum(first + 5, len(values))
    inside = [places[int(v)] if a <= places.get(int(v), -1) < b else -1 for v, a, b in zip(asked, first, last)]
    assert kept.find(asked, (first, last)).tolist() == inside


def test_trie_finds_the_contexts_of_each_word_alone():
    rng = np.random.default_rng(4)
    tokens, contexts = rng.integers(0, 50, 2000).astype(np.uint64) * 3, rng.integers(0, 90, 2000).astype(np.uint32)
    trie = lm.Trie(tokens, contexts, np.full(100, 500), 2000, 1, {})
    words, asked = np.arange(160, dtype=np.uint64), np.arange(100, dtype=np.uint32)
    counts, _, after = trie.look_up(words, np.full(160, 100), np.tile(asked, 160))
    seen = Counter(zip(tokens.tolist(), contexts.tolist()))
    assert (~np.isnan(after)).tolist() == [(w, c) in seen for w in range(160) for c in range(100)]
    assert counts[::100].tolist() == [(tokens == w).sum() for w in range(160)]


def tokens_of(text):
    return [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))] + [None]


def test_scores_match_plain_counts(spark):
    rng = random.Random(9)
    words = ["The", "the", "wind", "é", "x1", "north,"] + [f"w{i}" for i in range(60)]

    def walk():  # words mostly come in a fixed order, which single words cannot show
        at = 0
        for _ in range(rng.randrange(50)):
            at = (at + 1) % 66 if rng.random() < 0.8 else rng.randrange(66)
            yield words[at]

    texts = {i: " ".join(walk()) for i in range(300)}
    texts |= {300: None, 301: "", 302: "new words only here", 303: "wind " * 3000}
    found = assert_plain_counts(spark, texts)
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_every_preceding_word_has_its_own_counts(spark):
    texts = {i: f"v{i} w{i % 7} " * (1 + 50 * (i % 2)) for i in range(6000)}
    assert_plain_counts(spark, texts)


def assert_plain_counts(spark, texts):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double")
    out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    single, pairs, before = Counter(), Counter(), Counter()
    for i, t in texts.items():
        own = tokens_of(t)
        if not out[i]:
            single.update(own)
            pairs.update(zip([0, *own], own))
            before.update([0, *own][:-1])
    n, v, once = sum(single.values()), len(single), sum(c == 1 for c in single.values())
    found = lm.score_documents(docs, 5).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens_of(texts[r["doc_id"]])
        base = sum(math.log10((single[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        score = 0.0
        for a, b in zip([0, *own], own):
            share = (1 - lm.BIGRAM_SHARE if before[a] else 1) * (single[b] or once) / (n + once)
            score += math.log10(share + (lm.BIGRAM_SHARE * pairs[a, b] / before[a] if before[a] else 0))
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (out[r["doc_id"]], len(own), sum(single[t] > 0 for t in own), n)
        assert abs(r["base_score"] - base) < 1e-6
        assert abs(r["score"] - score) < 0.001 * len(own)
    return found


def test_repeats_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    assert len(lm.score_documents(docs).collect()) == 4
    assert lm.score_documents(docs.limit(0)).count() == 0
