"""License phrases against a plain search, and notices with small changes. Texts are made up around the phrases."""

from __future__ import annotations

import random
import re

from depotline.llm import licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.EXACT_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_match_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "License.", "apache", "General", "public", "é", "KK", "mit-license", "\n", "general public license"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(200)]
    texts += [None, "", "mit", "filler " * 30_000 + "MIT License"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string, pair int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_notices_may_have_small_changes(spark):
    texts = {1: "so permission is hereby granted, free of any charge, to any person obtaining one copy of this software", 2: "Licensed under CC BY-NC 4.0.",
             3: "permission is granted to any person in the free world to charge", 4: "redistribution and use, in source and binary forms with or without modification, are permitted"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["n_base"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: ("mit", 0), 2: ("cc-by-nc", 0), 3: ("", 0), 4: ("bsd", 0)}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_rows_keep_their_own_finds_whatever_their_ids(spark):
    rows = [(None, "the MIT license"), (None, "nothing"), (5, "under the Apache License"), (5, "nothing"), (5, "nothing"), (None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["base_labels"]) for r in found) == [
        (0, 0, ""), (0, 1, ""), (0, 3, "mit"), (5, 1, ""), (5, 1, ""), (5, 4, "apache")]
