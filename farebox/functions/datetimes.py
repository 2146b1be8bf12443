"""Time helpers: run windows, trip durations and monthly file names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Moment = dt.datetime | dt.date | str


def as_datetime(value: Moment) -> dt.datetime:
    """Accept a datetime, a date or ISO text and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    return dt.datetime.fromisoformat(text)


def as_date(value: Moment) -> dt.date:
    return as_datetime(value).date()


def ts_literal(value: Moment) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons push down to Parquet as is.

    Built from ISO text: a Python datetime literal would become an instant in
    the session time zone and shift the bound when that zone is not UTC.
    """
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_time_window(column: str | Column, start: Moment, end: Moment) -> Column:
    """``start <= column < end``; NULL never qualifies."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def days_covering(start: Moment, end: Moment) -> list[dt.date]:
    """Calendar days that share at least one instant with ``[start, end)``."""
    s, e = as_datetime(start), as_datetime(end)
    if e <= s:
        return []
    last = (e - dt.timedelta(microseconds=1)).date()
    days, d = [], s.date()
    while d <= last:
        days.append(d)
        d += dt.timedelta(days=1)
    return days


def widen_to_days(start: Moment, end: Moment) -> tuple[dt.date, dt.date]:
    """Smallest whole-day window ``[first_day, end_day)`` containing the window."""
    days = days_covering(start, end)
    if not days:
        d = as_date(start)
        return d, d
    return days[0], days[-1] + dt.timedelta(days=1)


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole elapsed seconds (truncated toward zero) divided by 60, rounded
    half away from zero to 2 decimals.  Negative when dropoff precedes pickup."""
    p = F.col(pickup) if isinstance(pickup, str) else pickup
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    seconds = F.timestamp_diff("SECOND", p, d)
    return F.round(seconds.cast("double") / F.lit(60.0), 2)


def months_between_inclusive(start: Moment, end: Moment) -> list[tuple[int, int]]:
    """(year, month) for every month from start's month through end's month.

    A start month after the end month gives no months.
    """
    s, e = as_date(start), as_date(end)
    y, m = s.year, s.month
    out = []
    while (y, m) <= (e.year, e.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_file_name(taxi_type: str, year: int, month: int) -> str:
    """Name of one landed monthly file, e.g. ``yellow_tripdata_2024-01.parquet``."""
    return f"{taxi_type}_tripdata_{year:04d}-{month:02d}.parquet"


def month_manifest(taxi_types, start: Moment, end: Moment) -> list[tuple[str, str]]:
    """(taxi_type, file name) for every type and month in the run, both end
    months included."""
    months = months_between_inclusive(start, end)
    return [(t, monthly_file_name(t, y, m)) for t in taxi_types for (y, m) in months]
