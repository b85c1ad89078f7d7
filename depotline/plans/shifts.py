"""Weeks in which a region's late rate changed for good.

A region's weeks are cut where two rates explain its late orders much better than
one. The gain of a cut is twice the logarithm of the likelihood ratio; the best
cut stays if its gain passes ``LEAST_GAIN``, and both parts are then searched in
the same way. The limit is high enough that chance alone seldom reaches it, though
every week is tried.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from depotline.plans.analytics import weekly_late_rate_change_of
from depotline.plans.layers import clean_lines

#: Twice the log-likelihood ratio that a change needs; among some hundred weeks chance rarely gives half of it.
LEAST_GAIN = 20.0
#: A rate that does not last so many weeks is a passing event.
LEAST_WEEKS = 4

_SHIFT_COLUMNS = ["order_region", "shift_week", "rate_before_pct", "rate_after_pct"]


def _likelihood(late: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Log-likelihood of so many late orders at their own rate."""
    rate = late / np.maximum(orders, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = late * np.log(rate), (orders - late) * np.log(1 - rate)
    return sum(np.where(np.isfinite(t), t, 0.0) for t in terms)


def change_points(late: np.ndarray, orders: np.ndarray) -> list[int]:
    """Positions at which a new rate begins, ascending."""
    sums = np.concatenate([[0], np.cumsum(late)]), np.concatenate([[0], np.cumsum(orders)])

    def search(first: int, last: int) -> list[int]:
        cuts = np.arange(first + LEAST_WEEKS, last - LEAST_WEEKS + 1)
        if not len(cuts):
            return []
        before, after = ([s[cuts] - s[first] for s in sums], [s[last] - s[cuts] for s in sums])
        whole = _likelihood(*(np.array([s[last] - s[first]]) for s in sums))
        gain = 2 * (_likelihood(*before) + _likelihood(*after) - whole)
        best = int(np.argmax(gain))
        return [] if gain[best] < LEAST_GAIN else search(first, cuts[best]) + [int(cuts[best])] + search(cuts[best], last)

    return search(0, len(late))


def _region_shifts(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week_start")
    late, orders = weeks["late_orders"].to_numpy(), weeks["orders"].to_numpy()
    points = change_points(late, orders)
    bounds = [0, *points, len(weeks)]
    rates = [100 * late[a:b].sum() / orders[a:b].sum() for a, b in zip(bounds, bounds[1:])]
    region, starts = weeks["order_region"].iloc[0], weeks["week_start"].tolist()
    found = [(region, starts[k], before, after) for k, before, after in zip(points, rates, rates[1:])]
    return pd.DataFrame(found, columns=_SHIFT_COLUMNS, dtype=object)


def late_rate_shifts_of(weeks: DataFrame) -> DataFrame:
    """Lasting changes of the late rate, from ``orders`` and ``late_orders`` per order_region and week_start.

    One row per change with the rates before and after it, each over all weeks up to the next change or the end
    of the data. A group holds the weeks of one region only.
    """
    return weeks.select("order_region", "week_start", "orders", "late_orders").groupBy("order_region").applyInPandas(
        _region_shifts, "order_region string, shift_week date, rate_before_pct double, rate_after_pct double")


def late_rate_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting changes of the late rate in the landed lines."""
    return late_rate_shifts_of(weekly_late_rate_change_of(clean_lines(spark, source_dir)))
