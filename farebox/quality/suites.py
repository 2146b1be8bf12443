"""The checks each table declares, in declaration order."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.operators.reports import FARE_RULE_EXEMPT_PAYMENTS
from farebox.quality.checks import (
    Check,
    accepted_values,
    custom_count,
    non_negative,
    not_null,
    positive,
    row_count_above,
    unique,
)

# Taxi types the staged table accepts.
ACCEPTED_TAXI_TYPES = ["yellow", "green"]


def payment_type_checks() -> list[Check]:
    """Declared checks of the payment code lookup (3)."""
    return [not_null("payment_type_id"), unique("payment_type_id"), not_null("payment_type_name")]


def rate_code_checks() -> list[Check]:
    """Declared checks of the rate code lookup (3)."""
    return [not_null("rate_code_id"), unique("rate_code_id"), not_null("rate_code_name")]


def taxi_zone_checks() -> list[Check]:
    """Declared checks of the taxi zone lookup (6)."""
    return [
        not_null("location_id"),
        not_null("borough"),
        not_null("zone"),
        not_null("service_zone"),
        unique("location_id"),
        positive("location_id"),
    ]


def staging_checks() -> list[Check]:
    """Declared checks of the staged trips (15)."""
    return [
        not_null("pickup_datetime"),
        not_null("dropoff_datetime"),
        not_null("pu_location_id"),
        not_null("do_location_id"),
        not_null("fare_amount"),
        not_null("taxi_type"),
        not_null("total_amount"),
        non_negative("passenger_count"),
        non_negative("trip_distance"),
        non_negative("tip_amount"),
        non_negative("tolls_amount"),
        non_negative("trip_duration_minutes"),
        accepted_values("taxi_type", ACCEPTED_TAXI_TYPES),
        row_count_above("row_count_greater_than_zero", 0),
        custom_count("dropoff_after_pickup", lambda: F.col("dropoff_datetime") < F.col("pickup_datetime")),
    ]


def trips_report_checks() -> list[Check]:
    """Declared checks of the daily trips report (9)."""
    def unreasonable_fare():
        # Three-valued logic: a NULL payment name never violates.
        return (
            (F.col("trip_count") > 10)
            & ~F.col("payment_type_name").isin(FARE_RULE_EXEMPT_PAYMENTS)
            & ((F.col("avg_fare") > 500) | (F.col("avg_fare") < 0))
        )

    return [
        not_null("trip_date"),
        not_null("taxi_type"),
        positive("trip_count"),
        non_negative("total_passengers"),
        non_negative("total_fare"),
        non_negative("total_tip"),
        non_negative("total_tolls"),
        non_negative("total_revenue"),
        custom_count("avg_fare_reasonable", unreasonable_fare),
    ]


def borough_report_checks() -> list[Check]:
    """Declared checks of the borough report (3)."""
    return [not_null("trip_date"), positive("trip_count"), non_negative("total_revenue")]


def rate_code_report_checks() -> list[Check]:
    """Declared checks of the rate code report (3)."""
    return [not_null("trip_date"), positive("trip_count"), non_negative("total_revenue")]


def player_stats_checks() -> list[Check]:
    """Declared checks of player stats (5)."""
    # Despite its name the declared check needs more than one row.
    return [
        not_null("name"),
        unique("name"),
        not_null("player_count"),
        positive("player_count"),
        row_count_above("more_than_one_row", 1),
    ]
