"""SimHash links against all pairs compared in full, on made-up fingerprints and texts."""

from __future__ import annotations

import random
import re

import xxhash

from depotline.llm import simhash
from depotline.llm.components import components


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    texts = [None, "", " \t\n", "One", "É one TWO", "a b c d", "a b c d e a b c d e a b", "x\x85y z w v \x1f q r s"]
    for t in texts:
        assert simhash.simhash(t) == plain_simhash(t)


def test_every_pair_within_the_distance_is_met_once(spark):
    rng = random.Random(5)
    values = {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(6)}
    signed = [simhash._signed(v) for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (0, 3, 4):
        found = [tuple(sorted(r)) for r in simhash.close_fingerprints(table, bits).collect()]
        expected = {tuple(sorted((a, b))) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits}
        assert len(found) == len(set(found))
        assert set(found) == expected


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 2), (2, 3), (3, 2)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] != x[1]]
    assert found == plain_components({n for x in real for n in x}, real)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_share_a_component_and_one_stays(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10_000)}" for _ in range(400)]
    near = [*base[:200], "changed", *base[201:]]
    texts = {9: " ".join(base), 4: " ".join(near).upper(), 5: " ".join(base), 1: "something else altogether is written here", 2: None, 3: "", 8: " "}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(9, texts[9], "x", 0), (None, "a text without an id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, fingerprint int")
    marks = {i: plain_simhash(t) for i, t in texts.items()}
    linked = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"]} == plain_components(texts, linked)
    left = simhash.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 1, 2, 4]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
