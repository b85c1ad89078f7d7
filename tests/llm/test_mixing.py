"""Mixing: targets against a plain sharing loop, kept totals, and documents taken near their target."""

from __future__ import annotations

import random

import numpy as np

from depotline.llm import mixing


def plain_targets(totals: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, held = {}, set()
    while True:
        rest = 1.5 * sum(totals.values()) - sum(2 * totals[s] for s in held)
        open_weight = sum(weight[s] for s in order if s not in held)
        target = {s: 2.0 * totals[s] if s in held else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in held and target[s] > 2 * totals[s]}
        if not over:
            return target
        held |= over


def test_flight_keeps_both_totals_and_landing_decides_all():
    rng = np.random.default_rng(4)
    size, chance = rng.integers(0, 500, 3000), rng.random(3000)
    flown = mixing.fly(chance, size, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert abs(flown.sum() - chance.sum()) < 1e-3 and abs(flown @ size - chance @ size) < 0.1
    same = mixing.fly(np.full(10, 0.5), np.full(10, 7), rng)
    assert abs(same.sum() - 5) < 1e-6
    last = mixing.land(mixing.fly(chance, size, rng, mixing.LANDING), size)
    assert set(last) <= {0.0, 1.0} and abs(last @ size - chance @ size) < 5


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "é", None])
        rows.append((i, source, " ".join(["w"] * rng.randrange(60)), 1.5))
    rows += [(9000, "a", None, None), (9001, "only empty", " \n", None), (9002, "b", "two words", 0.0), (9002, "b", "two words", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target double")
    found = mixing.mix_documents(docs).collect()
    assert len(found) == len(rows)
    totals, taken = {}, {}
    for r in found:
        totals[r["source"]] = totals.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    expected = plain_targets(totals)
    for r in found:
        assert abs(r["target"] - expected[r["source"]]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 3 for s in totals)
    assert sorted(found, key=repr) == sorted(mixing.mix_documents(docs.repartition(7)).collect(), key=repr)
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in found)
    assert mixing.take_mix(docs).columns == docs.columns


def test_groups_meet_in_later_passes(spark):
    rng = random.Random(3)
    rows = [(i, "s", rng.randrange(1, 90), 0.3) for i in range(2000)]
    units = spark.createDataFrame(rows, "doc_id long, source string, size long, chance double")
    drawn = {r["doc_id"]: r["drawn"] for r in mixing.balanced_sample(units, group_documents=30).collect()}
    assert len(drawn) == 2000
    assert abs(sum(drawn[i] * n for i, _, n, _ in rows) - 0.3 * sum(n for _, _, n, _ in rows)) <= 3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_documents(docs).count() == 0 and mixing.take_mix(docs).count() == 0
