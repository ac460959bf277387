"""Date and time expressions.

All of them work on UTC instants through epoch arithmetic, so results do not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000
# Leave dates as typed: four-digit year, one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, truncating the time."""
    days = F.floor(_c(seconds) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def day_start_ts(date: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_c(date)).cast("long") * F.lit(MICROS_PER_DAY))


def month_start_ts(ts: Column | str) -> Column:
    """00:00 UTC on the first day of the timestamp's UTC month."""
    return day_start_ts(F.trunc(utc_date(ts), "month"))


def parse_ymd(text: Column | str) -> Column:
    """``2024-03-04`` or ``2024-3-4`` as a date; NULL unless a real date."""
    col = _c(text)
    return F.when(col.rlike(YMD_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def weekday(date: Column | str) -> Column:
    """True from Monday to Friday."""
    return ~F.dayofweek(_c(date)).isin(1, 7)


def as_utc(instant: dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime; dates mean 00:00 UTC."""
    if not isinstance(instant, dt.datetime):
        instant = dt.datetime(instant.year, instant.month, instant.day)
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def covers_instant(start: Column | str, end: Column | str,
                   instant: dt.datetime) -> Column:
    """A ``[start, end]`` date period read as 00:00 UTC covers ``instant``.

    The start at 00:00 must be at or before the instant, and the end at 00:00
    NULL or at or after it.  Comparing dates keeps the predicate pushable to
    the Parquet scan.
    """
    instant = as_utc(instant)
    day = instant.date()
    at_midnight = instant.time() == dt.time(0)
    end_col = _c(end)
    end_ok = end_col >= F.lit(day) if at_midnight else end_col > F.lit(day)
    return (_c(start) <= F.lit(day)) & (end_col.isNull() | end_ok)
