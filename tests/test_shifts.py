"""Lasting changes of a rate: planted ones are found, and shuffled weeks stay quiet."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from depotline.plans import shifts

MONDAY = dt.date(2016, 1, 4)


def _weeks(rng, rates, orders=40):
    return rng.binomial(orders, rates), np.full(len(rates), orders)


@pytest.mark.parametrize("planted", [[], [60], [40, 100]])
def test_planted_changes_are_found(planted):
    rng = np.random.default_rng(len(planted))
    exact = 0
    for _ in range(50):
        rates = np.full(150, 0.5)
        for k, at in enumerate(planted):
            rates[at:] = (0.8, 0.55)[k]
        found = shifts.change_points(*_weeks(rng, rates))
        exact += len(found) == len(planted) and all(abs(a - b) <= 3 for a, b in zip(found, planted))
    assert exact >= 45


def test_rates_before_and_after_per_region(spark):
    rows = [(region, MONDAY + dt.timedelta(weeks=k), 100, late if k >= 20 else 30)
            for region, late in ((None, 80), ("quiet", 30)) for k in range(50)]
    weeks = spark.createDataFrame(rows, "order_region string, week_start date, orders long, late_orders long")
    assert [tuple(r) for r in shifts.late_rate_shifts_of(weeks).collect()] == [(None, MONDAY + dt.timedelta(weeks=20), 30.0, 80.0)]
    assert shifts.late_rate_shifts_of(weeks.limit(0)).count() == 0
