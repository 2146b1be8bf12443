"""Table sinks: replace, append, and replace one time or date window.

Tables are Parquet folders.  Windowed tables are partitioned by day, so a window
replacement rewrites only the days it touches.  A day that the window covers in part
keeps its rows outside the window: they join the new rows before the day is written.

Replacements go through a journal (``farebox.sinks.journal``): a run that stops at any step
is completed or has changed nothing when the next one begins, whatever its window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.datetimes import (
    Moment,
    as_datetime,
    days_covering,
    in_time_window,
    widen_to_days,
)
from farebox.sinks.journal import DayReplacement, complete_replacements, prepare
from farebox.sinks.layout import DayPartitionedTable, by_day, day_layout, read_day_table

__all__ = ["DayPartitionedTable", "read_day_table"]


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """The result becomes the whole table; nothing of the old contents survives."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = day_layout(df, partition_by).write.mode("overwrite").partitionBy(partition_by)
    writer.parquet(path)


def full_refresh(df: DataFrame, table: DayPartitionedTable) -> None:
    """Rebuild a day-partitioned table from scratch, days outside the new
    range included."""
    by_day(table.with_day(df), table).write.mode("overwrite").partitionBy(table.partition_column).parquet(table.path)


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Add rows without rewriting existing files; duplicates are kept."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


@dataclass
class WindowReplacement:
    """What a window replacement did.

    ``completed`` counts replacements of stopped runs that were carried out first.
    """

    written_days: list[dt.date]
    removed_days: list[dt.date]
    completed: int = 0


def carry_out(entry: DayReplacement, completed: int = 0) -> WindowReplacement:
    """Publish a replacement recorded in this run and clear it away."""
    written = entry.written_days
    removed = entry.publish()
    entry.finish()
    # The entry was made in this run and is no longer needed.
    storage.delete(entry.spark, entry.folder)
    return WindowReplacement(written, removed, completed)


def prepare_time_window(new_rows: DataFrame, table: DayPartitionedTable, start: Moment, end: Moment) -> DayReplacement:
    """Records the replacement of the rows whose ``table.time_column`` lies in ``[start, end)``.

    Exactly the window is replaced: rows of boundary days outside it survive.  New rows
    outside the window or with a NULL time are rejected.
    """
    s, e = as_datetime(start), as_datetime(end)
    rows = table.with_day(new_rows.where(in_time_window(table.time_column, s, e)))
    days = days_covering(s, e)
    partial = [moment.date() for moment in (s, e) if moment.time() != dt.time(0) and moment.date() in days]
    if partial:
        stored = storage.read_parquet_or_empty(new_rows.sparkSession, table.path, table.stored_schema)
        outside = F.col(table.partition_column).isin(partial) & ~in_time_window(table.time_column, s, e)
        rows = rows.unionByName(stored.where(outside))
    return prepare(rows, table, days)


def replace_time_window(
    new_rows: DataFrame, table: DayPartitionedTable, start: Moment, end: Moment
) -> WindowReplacement:
    """Replace the rows whose ``table.time_column`` lies in ``[start, end)``; see ``prepare_time_window``."""
    completed = complete_replacements(new_rows.sparkSession, table)
    if not days_covering(as_datetime(start), as_datetime(end)):
        return WindowReplacement([], [], completed)
    return carry_out(prepare_time_window(new_rows, table, start, end), completed)


def replace_date_window(
    new_rows: DataFrame, table: DayPartitionedTable, start: Moment, end: Moment
) -> WindowReplacement:
    """Replace the days of ``[start, end)`` in a table partitioned by a date.

    A part-day window is widened to whole days, so a stored day always covers
    the whole day.  Window days without new rows are emptied.
    """
    first, last_excl = widen_to_days(start, end)
    days = days_covering(first, last_excl) if first < last_excl else []
    return replace_days(new_rows, table, days)


def replace_days(rows: DataFrame, table: DayPartitionedTable, days: list[dt.date] | None = None) -> WindowReplacement:
    """Replace exactly the listed days, or those that ``rows`` holds.

    Rows of other days are rejected and listed days without rows are emptied.
    """
    completed = complete_replacements(rows.sparkSession, table)
    if days is None:
        return carry_out(prepare(table.with_day(rows), table), completed)
    if not days:
        return WindowReplacement([], [], completed)
    return carry_out(prepare(table.with_day(rows.where(table.day().isin(list(days)))), table, days), completed)
