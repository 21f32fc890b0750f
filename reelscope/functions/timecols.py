"""Local (UTC+8) days of epoch-second creation times, in 64-bit arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_UTC_OFFSET_HOURS = 8
DAY_SECONDS = 86_400
DAY_MS = 86_400_000


def _offset_s(hours: int) -> int:
    return hours * 3600


def local_day(ctime: Column, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """The local calendar date of epoch seconds, independent of the session zone."""
    shifted = ctime.cast("long") + F.lit(_offset_s(utc_offset_hours))
    days = (shifted - F.pmod(shifted, F.lit(DAY_SECONDS))) / F.lit(DAY_SECONDS)
    return F.date_from_unix_date(days.cast("int"))


def local_day_start_ms(ctime: Column, offset_days: int = 0,
                       utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Epoch milliseconds of the local midnight starting the day of ``ctime``,
    moved by whole days; the day offset is multiplied in 64 bits."""
    ms = ctime.cast("long") * F.lit(1000)
    start = ms - F.pmod(ms + F.lit(_offset_s(utc_offset_hours) * 1000), F.lit(DAY_MS))
    return start + F.lit(offset_days).cast("long") * F.lit(DAY_MS)


def local_midnight_ms(day: dt.date, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> int:
    """Epoch milliseconds of the local midnight that starts ``day`` (a literal)."""
    epoch_days = (day - dt.date(1970, 1, 1)).days
    return epoch_days * DAY_MS - _offset_s(utc_offset_hours) * 1000


def local_today(utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> dt.date:
    """Today's date in the local zone, from the wall clock of the caller."""
    tz = dt.timezone(dt.timedelta(hours=utc_offset_hours))
    return dt.datetime.now(tz).date()


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def seconds_window(since_ms: int, until_ms: int | None) -> tuple[int, int | None]:
    """Bounds on epoch seconds equal to ``since_ms <= ctime*1000 < until_ms``.

    Comparing the bare column with literals lets the filter reach the scan.
    """
    lo = -((-since_ms) // 1000)  # ceil
    hi = None if until_ms is None else -((-until_ms) // 1000)
    return lo, hi


def ctime_in_window(ctime: Column, since_ms: int, until_ms: int | None) -> Column:
    lo, hi = seconds_window(since_ms, until_ms)
    cond = ctime >= F.lit(lo)
    if hi is not None:
        cond = cond & (ctime < F.lit(hi))
    return cond
