"""Fingerprints: neighbours and edits against a plain loop, likeness against true similarity, classes against all pairs."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from depotline.llm import minhash


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def made_up_texts():
    rng = random.Random(12)
    texts = []
    for _ in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 400))]
        texts.append(" ".join(words))
        for changes in (1, 3, 12):
            own = list(words)
            for _ in range(changes):
                own[rng.randrange(len(own))] = "new"
            texts.append(" ".join(own))
    return texts


def test_neighbours_edits_and_repeats(spark):
    texts = {3 * i - 50: t for i, t in enumerate(made_up_texts())} | {900: None, 901: "", 902: "é" * 9, 903: "word " * 40_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, guest string")
    order = sorted(texts)
    for ranges in (1, 7, 300):
        found = {r["doc_id"]: r for r in minhash.fingerprint_documents(docs, ranges).collect()}
        assert sorted(found) == order
        for i, after in zip(order, order[1:] + order[:1]):
            text, n = texts[i] or "", len(texts[i] or "") // 4
            changed = text[: len(text) - n] + (texts[after] or "")[:n]
            assert found[i]["n_chars"] == len(text)
            assert found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
            assert (found[i]["near_next"] == 1) == (found[i]["fingerprint"] == found[after]["fingerprint"])
    twice = minhash.fingerprint_documents(docs.union(docs), 5).collect()
    assert len(twice) == 2 * len(texts)
    assert minhash.fingerprint_documents(docs.limit(0)).count() == 0
    assert minhash.fingerprint_documents(docs.limit(1)).count() == 1


def test_likeness_estimates_similarity():
    texts = made_up_texts()
    found = minhash.signatures(pa.array(texts))
    errors = [abs(minhash.likeness(found[i : i + 1], found[i + k : i + k + 1])[0] - jaccard(texts[i], texts[i + k])) for i in range(0, len(texts), 4) for k in (1, 2, 3)]
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04


def classes_by_all_pairs(texts):
    """Smallest index reachable from each text over pairs with similarity 0.8 or more."""
    found = list(range(len(texts)))
    sets = [shingles(t or "") for t in texts]
    for b in range(len(texts)):
        for a in range(b):
            alike = (texts[a] or "") == (texts[b] or "") or 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) > 0
            if alike and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = [low if c == high else c for c in found]
    return found


def test_classes_match_all_pairs(spark):
    drifting = [f"d{k}" for k in range(300)]
    chain = []
    for k in range(40):  # neighbours are near duplicates, the ends have nothing in common
        drifting[7 * k : 7 * k + 7] = [f"new{k}-{j}" for j in range(7)]
        chain.append(" ".join(drifting))
    texts = [*made_up_texts(), *chain, chain[3], None, "", " ", "one two", "one two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)


def test_classes_of_odd_rows(spark):
    text = made_up_texts()[0]
    rows = [(None, text), (7, text + " end"), (7, text + " end"), (7, "other words"), (None, "no id at all"), (9, None)]
    found = minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [(None, 7), (7, 7), (7, 7), (7, 7), (None, None), (9, 9)]))
    assert minhash.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_name_the_class_of_distant_near_copies(spark, tmp_path):
    texts = made_up_texts()
    rows = [(1, texts[0]), (2, texts[4]), (3, None), (4, texts[8]), (5, texts[0] + " end"), (5, texts[4]), (None, texts[8]), (6, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = minhash.document_fingerprints(spark, str(tmp_path)).select("doc_id", "n_chars", "class_id").collect()
    classes = [1, 2, 3, 4, 1, 2, 4, 3]
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, len(t or ""), c)) for (i, t), c in zip(rows, classes))


def test_texts_with_a_common_passage_are_not_paired_unless_similar(spark):
    rng = random.Random(5)
    passage = " ".join(f"p{k}" for k in range(150))
    own = [" ".join(f"o{k}-{rng.randrange(10**6)}" for k in range(60)) for _ in range(120)]
    texts = [f"{passage} {o}" for o in own]  # similarity 0.55
    texts += [t + " end" for t in texts[:7]]
    rows = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    placed = rows.selectExpr("1L AS band", "node", "node AS class")
    pairs = minhash.pairs_between_classes(placed, rows.select("node", minhash._packed("text").alias("packed")), 0.8)
    assert sorted((r["a"], r["b"]) for r in pairs.collect()) == [(k, 120 + k) for k in range(7)]
