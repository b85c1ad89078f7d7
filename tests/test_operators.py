"""Operators checked against brute-force Python on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from depotline.operators.ranking import equal_groups, with_global_index
from depotline.plans.sequences import visitor_sessions_of


def _ntile(n: int, groups: int) -> list[int]:
    q, r = divmod(n, groups)
    out = []
    for g in range(groups):
        out += [g + 1] * (q + 1 if g < r else q)
    return out


def test_global_index_and_equal_groups_match_ntile(spark, work_root):
    rng = random.Random(3)
    for n in (1, 4, 5, 23, 250):
        rows = [(i, rng.randint(0, 6)) for i in range(n)]
        df = spark.createDataFrame(rows, "id long, v int").repartition(5)
        idx = with_global_index(spark, df, [F.asc("v"), F.desc("id")], "_i", work_root)
        got = {r.id: r.g for r in idx.select("id", equal_groups(F.col("_i"), F.lit(n), 5).alias("g")).collect()}
        ordered = sorted(rows, key=lambda t: (t[1], -t[0]))
        want = {row[0]: g for row, g in zip(ordered, _ntile(n, 5))}
        assert got == want


def _sessions_brute(rows, gap):
    by_visitor = {}
    for r in set(rows):
        by_visitor.setdefault(r[0], []).append(r)
    out = set()
    for visitor, rs in by_visitor.items():
        rs.sort(key=lambda r: r[1])
        start = prev = rs[0][1]
        members = [rs[0]]
        for r in rs[1:]:
            if (r[1] - prev).total_seconds() > gap:
                out.add((visitor, start, prev, len(members)))
                start, members = r[1], []
            members.append(r)
            prev = r[1]
        out.add((visitor, start, prev, len(members)))
    return out


def test_sessions_span_midnight_and_split_on_gaps(spark):
    # Made-up requests: a visitor active across midnight, exact 30-minute gaps, repeats, and a busy crawler.
    base = dt.datetime(2018, 1, 1, 23, 0)
    rng = random.Random(5)
    rows = []
    for i in range(6):
        rows.append(("10.0.0.1", base + dt.timedelta(minutes=20 * i)))
    rows.append(("10.0.0.1", base + dt.timedelta(minutes=100 + 30)))
    rows.append(("10.0.0.1", base + dt.timedelta(minutes=100 + 61)))
    rows.append(("10.0.0.1", base + dt.timedelta(minutes=20)))
    t = base
    for _ in range(300):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90]))
        rows.append(("192.0.2.7", t))
    df = spark.createDataFrame(
        [(v, ts, ts, "/p", None, None, None, 200) for v, ts in rows],
        "visitor_ip string, event_time timestamp, received_at timestamp, url string, product_name string, "
        "category_name string, department_name string, http_status int")
    got = {(r.visitor_ip, r.session_start, r.session_end, r.requests)
           for r in visitor_sessions_of(df).collect()}
    assert got == _sessions_brute(rows, 30 * 60)


def test_pairs_of_a_giant_order_are_split_and_exact(spark):
    from itertools import combinations

    from depotline.plans.analytics import product_pair_baskets_of
    # Made-up lines: one order with 40 products (split with a low threshold), small orders, a repeat.
    rows = [(1, p) for p in range(40)] + [(2, 3), (2, 5), (2, 5), (3, 7), (4, 1), (4, 39)]
    lines = spark.createDataFrame(rows, "order_id long, product_card_id long")
    got = {tuple(r) for r in product_pair_baskets_of(lines, split_above=4).collect()}
    baskets = {}
    for o, p in set(rows):
        baskets.setdefault(o, set()).add(p)
    counts, per = {}, {}
    for ps in baskets.values():
        for p in ps:
            per[p] = per.get(p, 0) + 1
        for a, b in combinations(sorted(ps), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {(a, b, n, per[a], per[b]) for (a, b), n in counts.items()}
