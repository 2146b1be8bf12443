"""Row filters for raw trips: the run window and the staging validity rules.

All predicates are plain column comparisons, so Catalyst pushes them into the
Parquet scan as ``PushedFilters`` and skips row groups outside the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.datetimes import Moment, in_time_window


def in_window(df: DataFrame, column: str, start: Moment, end: Moment) -> DataFrame:
    """Rows with ``start <= column < end``; NULL times drop out."""
    return df.where(in_time_window(column, start, end))


def validity_rules() -> list[tuple[str, Column]]:
    """The staging validity rules in the order they are reported.

    Each entry is ``(reason, passes)``.  A NULL fails every rule except the tip
    rule, where NULL means no tip was recorded.  Negative tolls, negative
    passenger counts and NULL zone ids are deliberately not tested here; the
    staging checks report them instead.
    """
    return [
        ("fare_invalid", F.coalesce(F.col("fare_amount") >= 0, F.lit(False))),
        ("distance_invalid", F.coalesce(F.col("trip_distance") >= 0, F.lit(False))),
        ("total_invalid", F.coalesce(F.col("total_amount") >= 0, F.lit(False))),
        ("dropoff_null", F.col("dropoff_datetime").isNotNull()),
        (
            "dropoff_before_pickup",
            F.coalesce(F.col("dropoff_datetime") >= F.col("pickup_datetime"), F.lit(False)),
        ),
        ("tip_negative", F.col("tip_amount").isNull() | (F.col("tip_amount") >= 0)),
    ]


def is_valid() -> Column:
    """True when a raw trip passes every validity rule."""
    passes = F.lit(True)
    for _, rule in validity_rules():
        passes = passes & rule
    return passes


def valid_trips(df: DataFrame) -> DataFrame:
    """Raw trips that pass the staging validity rules, unchanged, repeats kept."""
    return df.where(
        (F.col("fare_amount") >= 0)
        & (F.col("trip_distance") >= 0)
        & (F.col("total_amount") >= 0)
        & (F.col("dropoff_datetime") >= F.col("pickup_datetime"))
        & (F.col("tip_amount").isNull() | (F.col("tip_amount") >= 0))
    )


def rejection_reason(start: Moment, end: Moment) -> Column:
    """The first rule a raw trip breaks, or NULL when it would be staged.

    Order: pickup_null, outside_window, then the validity rules.
    """
    reason = F.when(F.col("pickup_datetime").isNull(), F.lit("pickup_null")).when(
        ~in_time_window("pickup_datetime", start, end), F.lit("outside_window")
    )
    for name, passes in validity_rules():
        reason = reason.when(~passes, F.lit(name))
    return reason
