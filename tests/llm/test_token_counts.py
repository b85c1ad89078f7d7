"""Token counts against a plain dynamic programme for each pre-token."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from depotline.llm import token_counts as tc
from depotline.llm.words import text_blocks

PIECES = [bytes([i]) for i in range(256)] + [b"an", b" an", b"ana", b"nan", b" ba", b"banana", b"\n ", "é".encode(), b"aa", b"aaaa"]


def plain_count(text: str) -> int:
    total = sum(1 / (r + 1) for r in range(len(PIECES)))
    cost = {p: round(1024 * math.log((r + 1) * total)) for r, p in enumerate(PIECES)}
    tokens = 0
    for part in re.findall(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text.encode()):
        best = [(0, 0)]
        for end in range(1, len(part) + 1):
            best.append(min((best[a][0] + cost[part[a:end]], best[a][1] + 1) for a in range(max(0, end - 6), end) if part[a:end] in cost))
        tokens += best[-1][1]
    return tokens


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabn é\n"), max_size=90), max_size=6))
def test_counts_match_a_plain_programme(texts):
    vocabulary, found = tc.Vocabulary(PIECES), []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), 100):
        found += tc.block_counts(vocabulary, data, offsets)[0].tolist()
    assert found == [plain_count(t) for t in texts]


def test_long_runs_are_split_as_a_whole(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["banana", "an", "a", "é", "中文", "b"], k=rng.randint(30, 400))) for _ in range(40)]
    for stretch in (1 << 16, 100):
        monkeypatch.setattr(tc, "_STRETCH", stretch)
        _, _, data, offsets = next(text_blocks(pa.array(texts)))
        assert tc.block_counts(tc.Vocabulary(PIECES), data, offsets)[0].tolist() == [plain_count(t) for t in texts]


def test_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, "the cat", 5), (1, "the cat", 5), (2, None, None), (3, "", 0), (4, "x" * 100_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = [(r["doc_id"], r["n_tokens"], r["n_bytes"]) for r in tc.count_tokens(docs, path).collect()]
    assert found[:4] == [(1, 2, 7), (1, 2, 7), (2, 0, 0), (3, 0, 0)] and 0 < found[4][1] < 100_000 == found[4][2]
    assert tc.count_tokens(docs.limit(0), path).count() == 0
    assert np.all(np.diff(tc.load_vocabulary(path).hashes.astype(object)) > 0)
