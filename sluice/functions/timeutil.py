"""Time arithmetic on zoneless (wall-clock) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
DAY_LAST_SECOND = "23:59:59"


def to_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """end - start in whole microseconds; exact for zoneless timestamps across clock changes."""
    return F.timestamp_diff("MICROSECOND", to_col(start), to_col(end))


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """end - start in fractional hours, exact to the microsecond; NULL when either is NULL."""
    return elapsed_micros(start, end) / F.lit(MICROS_PER_HOUR)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A UTC instant from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_moment(value: dt.datetime | str) -> dt.datetime:
    """A zoneless moment from a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(tzinfo=None)


def whole_day(col: str | Column, day: dt.date | str) -> Column:
    """D 00:00:00 <= col < D+1 00:00:00: the whole calendar day, a range the Parquet scan can push."""
    d = as_date(day)
    return (to_col(col) >= ntz(d)) & (to_col(col) < ntz(d + dt.timedelta(days=1)))


def silver_day(col: str | Column, day: dt.date | str) -> Column:
    """D 00:00:00 <= col <= D 23:59:59: silver's day filter, which leaves out the last fraction
    of a second of the day."""
    d = as_date(day)
    return (to_col(col) >= ntz(d)) & (to_col(col) <= ntz(dt.datetime.combine(d, dt.time(23, 59, 59))))


def source_day(col: str | Column, day: dt.date | str) -> Column:
    """D 00:00:00.000 < col <= D 23:59:59.999: the API's day filter, which leaves out midnight."""
    d = as_date(day)
    return (to_col(col) > ntz(d)) & (
        to_col(col) <= ntz(dt.datetime.combine(d, dt.time(23, 59, 59, 999000)))
    )


def within_silver_time_of_day(col: str | Column) -> Column:
    """True when the time of day is at most 23:59:59 (silver's filter applied on any day)."""
    c = to_col(col)
    return c <= F.timestamp_add("SECOND", F.lit(86399), c.cast("date").cast("timestamp_ntz"))


def week_monday(col: str | Column) -> Column:
    """The Monday of the week holding col (weeks start on Monday)."""
    return F.date_trunc("week", to_col(col)).cast("date")


def date_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
