"""Streaming row counts per pickup day with a lateness watermark.

Counts are kept in Spark's state store per pickup day and emitted once the
watermark (the latest pickup seen minus the allowed lateness) passes the end
of the day.  Rows for a day already emitted arrive too late and are dropped by
the watermark, which keeps the state bounded however long the stream runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.coerce import utc_wall_clock
from farebox.functions.datetimes import ts_literal

_EPOCH = dt.datetime(1970, 1, 1)


def as_instant(wall_clock_utc: str) -> F.Column:
    """A UTC wall-clock TIMESTAMP_NTZ as an instant (watermarks need one)."""
    micros = F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), F.col(wall_clock_utc))
    return F.timestamp_micros(micros)


def late_row_counts(raw_stream: DataFrame, allowed_lateness: str = "14 days") -> DataFrame:
    """Rows per pickup day (UTC), final once the watermark passes the day."""
    return (
        raw_stream.where(F.col("pickup_datetime").isNotNull())
        .select(as_instant("pickup_datetime").alias("pickup_at"))
        .withWatermark("pickup_at", allowed_lateness)
        .groupBy(F.window("pickup_at", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.to_date(utc_wall_clock(F.col("day.start"))).alias("trip_date"), "row_count")
    )
