"""Column expressions shared by the jobs."""

from farebox.functions.coerce import to_double, to_long, to_utc_timestamp_ntz
from farebox.functions.datetimes import (
    days_covering,
    duration_minutes,
    in_time_window,
    month_manifest,
    monthly_file_name,
    widen_to_days,
)
from farebox.functions.money import exact_mean, exact_sum, hundredths

__all__ = [
    "days_covering",
    "duration_minutes",
    "exact_mean",
    "exact_sum",
    "hundredths",
    "in_time_window",
    "month_manifest",
    "monthly_file_name",
    "to_double",
    "to_long",
    "to_utc_timestamp_ntz",
    "widen_to_days",
]
