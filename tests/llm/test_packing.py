"""Packing: token round trip, no overlap, little padding, and first fit against a plain search."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotline.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_first_fit_decreasing_matches_a_plain_search(lengths):
    bins, offsets = packing.first_fit_decreasing(np.array(lengths, int), 50)
    full, expected = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        b = next((b for b, n in enumerate(full) if n + lengths[i] <= 50), len(full))
        if b == len(full):
            full.append(0)
        expected[i] = (b, full[b])
        full[b] += lengths[i]
    assert {i: (int(b), int(o)) for i, (b, o) in enumerate(zip(bins, offsets))} == expected


def test_ids_equal_the_tokenizer_also_across_cuts():
    plain = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    bpe = packing.encoder(VOCABULARY)
    for text in ["", "It's  a test\n\n of   cuts. é😀 1234 x", "word " * 50, "a b  c d e\t f 's <|endoftext|> g", "a  <|endoftext|><|endoftext|>\n b <|endoftext|", "x" * 300]:
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        assert packing.token_ids(text, bpe).tolist() == ids
        assert packing.token_ids(text, bpe, chunk=5).tolist() == ids
    assert packing.token_ids(None, bpe).tolist() == [1]


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["north", "wind", "é", "12", "\n"]) for _ in range(rng.randrange(900))) for i in range(400)}
    texts |= {400: None, 401: "", 402: "long text " * 9000}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, start int, pack_group string")
    packed = packing.pack_documents(docs, VOCABULARY).cache()
    bpe = packing.encoder(VOCABULARY)
    sequences = {}
    for r in packed.collect():
        ids = packing.token_ids(texts[r["doc_id"]], bpe)
        assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        assert r["doc_tokens"] == len(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = 0
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.LENGTH
        total += at
    assert total == sum(len(packing.token_ids(t, bpe)) for t in texts.values())
    assert total > 0.98 * packing.LENGTH * (len(sequences) - 1)
    made = packing.token_sequences(docs, packed, VOCABULARY).collect()
    assert sorted(sum(len(r["ids"]) for r in made) for _ in [0]) == [total]
    assert {r["sequence_id"] for r in made} == set(sequences)
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
