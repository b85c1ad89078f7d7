"""Date and time expressions that do not depend on the session time zone.

Order and shipping dates arrive as local date-time text. Parsing is strict: the
text must fit the layout as a whole and name a real day, else the result is
null. Event stamps are instants; their calendar date and hour are taken in UTC
from epoch seconds, so the answer is the same whatever time zone a session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.schema import DATE_TIME_PATTERN

# Shape of M/d/yyyy H:mm text: one or two digit month, day and hour, four digit
# year, two digit minutes, nothing before or after.
DATE_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_date(text: Column | str, pattern: str = DATE_TIME_PATTERN) -> Column:
    """Calendar date of M/d/yyyy H:mm text; null for null or non-conforming text.

    The shape check rejects added seconds, missing times and dashes up front;
    ``try_to_date`` then rejects impossible days such as 2/30 and never raises,
    with or without ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_TIME_SHAPE), F.try_to_date(t, pattern))


def parse_local_time(text: Column | str, pattern: str = DATE_TIME_PATTERN) -> Column:
    """Date and time of M/d/yyyy H:mm text as a timestamp, reading the wall clock as UTC.

    Built from the parsed date plus hours and minutes in epoch seconds, so the
    session time zone plays no part. Null wherever ``parse_local_date`` is null.
    """
    t = _col(text)
    day = parse_local_date(t, pattern)
    hour = F.regexp_extract(t, r" ([0-9]{1,2}):", 1).cast("long")
    minute = F.regexp_extract(t, r":([0-9]{2})$", 1).cast("long")
    seconds = F.unix_date(day).cast("long") * _SECONDS_PER_DAY + hour * 3600 + minute * 60
    return F.when(day.isNotNull(), F.timestamp_seconds(seconds))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    day = _col(d)
    # dayofweek: 1 = Sunday ... 7 = Saturday; Monday maps to 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
