"""Date and time helpers (the session runs in UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ts(c: Column | str) -> Column:
    """Epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(_col(c))


def decade(ts: Column | str) -> Column:
    """floor(year / 10) * 10 of a timestamp; NULL stays NULL."""
    return (F.floor(F.year(_col(ts)) / 10) * 10).cast("int")


def year_start_epoch(year: int) -> int:
    """UTC epoch seconds of the first second of ``year``."""
    return int((dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) - _EPOCH).total_seconds())


def epoch_bounds(start_year: int, end_year: int) -> tuple[int, int]:
    """Half-open epoch range [start of start_year, start of end_year + 1)."""
    return year_start_epoch(start_year), year_start_epoch(end_year + 1)


def previous_utc_day(now: dt.datetime | None = None) -> dt.date:
    """Yesterday in UTC: the default processing day of a daily run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def day_bounds_ntz(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[day 00:00, next day 00:00) as naive datetimes for range predicates."""
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def on_day(ts: Column | str, day: dt.date) -> Column:
    """Timestamp falls on ``day``; written as a range so Parquet can skip row groups."""
    start, end = day_bounds_ntz(day)
    c = _col(ts)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
