"""Means and percentages rounded once, from exact decimals.

Money arrives as doubles. Summing doubles makes a rounded total depend on row
order, and a ratio such as 23/160 x 100 lands just below its tie in binary. So
measures are summed as decimals, which hold each value as printed. A quotient is
never stored with some places and then rounded again: whole-number division of
the two decimals gives the rounded value directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for any money or rate value carried to ten decimal places.
EXACT = T.DecimalType(30, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The column as a decimal holding its printed value."""
    return _col(c).cast(EXACT)


def rounded(c: Column | str, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def _quotient(num: Column | str, den: Column | str, times: int, places: int, half_even: bool = False) -> Column:
    """num / den x times to ``places`` decimals; null when den is zero or null.

    |num| x scale / |den| is rounded half up as (2 |num| scale + |den|) div (2 |den|), on whole numbers of that scale.
    """
    scale = times * 10**places
    n, d = exact(num), F.nullif(exact(den), F.lit(0).cast(EXACT))
    top, bottom = F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2)
    whole = F.call_function("div", top, bottom)
    if half_even:
        whole = F.when((top % bottom == 0) & (whole % 2 == 1), whole - 1).otherwise(whole)
    return F.when((n < 0) != (d < 0), -whole).otherwise(whole).cast("double") / F.lit(float(10**places))


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den x 100, rounded half away from zero; null when den is zero or null."""
    return _quotient(num, den, 100, places)


def mean(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean from a sum and a non-null count, rounded half away from zero; null when count is 0."""
    return _quotient(total, count, 1, places)


def bround_pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den x 100 rounded half to even, as headline numbers are."""
    return _quotient(num, den, 100, places, half_even=True)
