"""UTC calendar arithmetic on epoch-millisecond timestamps.

Dates and hours are computed with integer arithmetic rather than through
``TimestampType``, so the result is UTC whatever the session time zone is,
and the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
EPOCH = dt.date(1970, 1, 1)
# 1970-01-05, epoch day 4, is the first Monday after the epoch.
FIRST_MONDAY_EPOCH_DAY = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, rounding towards minus infinity."""
    ts = _col(ts)
    return F.floor(ts / F.lit(MS_PER_DAY)).try_cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an epoch-millisecond timestamp; NULL stays NULL."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC of an epoch-millisecond timestamp."""
    ts = _col(ts)
    return F.floor(F.pmod(ts, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    date = _col(date)
    offset = F.pmod(F.unix_date(date) - F.lit(FIRST_MONDAY_EPOCH_DAY), F.lit(7))
    return F.date_sub(date, offset)


def to_date(value: dt.date | str | None) -> dt.date | None:
    """Accept ``datetime.date``, ``datetime.datetime`` or ``YYYY-MM-DD`` text."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start_ms(day: dt.date, zone: str | None = None) -> int:
    """Epoch milliseconds at which ``day`` begins in UTC, or in ``zone`` (such as ``Europe/Berlin``)."""
    if zone is None:
        return (day - EPOCH).days * MS_PER_DAY
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).timestamp()) * 1000


def local_millis(ts: Column | str, zone: str | None) -> Column:
    """Epoch milliseconds moved by the zone's offset at that moment, so that the
    UTC date and hour of the result are the local ones. Any session zone gives the same.
    Without a zone they stay as they are."""
    if zone is None:
        return _col(ts)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(_col(ts)), zone))
