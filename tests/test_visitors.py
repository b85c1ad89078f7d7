"""Shared visitors from daily summaries against exact sets, for the whole log and for a range of days."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from depotline.plans import visitors
from depotline.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("first,last", [(None, None), (dt.date(2016, 1, 1), dt.date(2016, 6, 30))])
def test_estimates_are_near_exact_sets(spark, work_root, first, last):
    views = read_table(spark, data_dir("sf0.01"), "product_views").where("product_name is not null")
    sets: dict[str, set] = {}
    for name, ip, day in views.selectExpr("product_name", "visitor_ip", "to_date(event_time)").distinct().collect():
        if (first or day) <= day <= (last or day):
            sets.setdefault(name, set()).add(ip)
    got = visitors.visitor_overlap(spark, data_dir("sf0.01"), work_root, first, last)
    rows = {(r["product_a"], r["product_b"]): (r["shared_estimate"], r["either_estimate"]) for r in got.collect()}
    assert rows.keys() == set(combinations(sorted(sets), 2))
    for (a, b), (shared, either) in rows.items():
        exact = len(sets[a] | sets[b])
        assert abs(shared - len(sets[a] & sets[b])) <= 0.05 * exact and abs(either - exact) <= 0.05 * exact
    assert all("daily_visitors" in f for f in got.inputFiles())
