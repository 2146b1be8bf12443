"""Attach payment, rate code and zone attributes to trips.

All four joins are left outer joins on a unique lookup key, so no trip is
dropped or repeated.  The zone table is joined twice (pickup and dropoff); when
broadcast, Spark reuses the one broadcast for both joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from farebox.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_row_counts, lookup


@dataclass
class Lookups:
    """The three code tables, with their broadcast decisions made once."""

    payments: DataFrame
    rate_codes: DataFrame
    zones: DataFrame
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    def __post_init__(self) -> None:
        self._small: dict[str, bool] | None = None

    def small(self, name: str) -> bool:
        """Whether a lookup is proven small enough to broadcast.

        All three row counts are bounded (at most one row past the limit is
        read from each) and taken in a single job.
        """
        if self._small is None:
            self._small = bounded_row_counts(
                {n: getattr(self, n) for n in ("payments", "rate_codes", "zones")},
                self.max_broadcast_rows,
            )
        return self._small[name]


def attach_payment_names(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds ``payment_type_name`` by ``payment_type``."""
    return lookup(
        trips, lookups.payments, "payment_type", "payment_type_id",
        {"payment_type_name": "payment_type_name"}, broadcast=lookups.small("payments"),
    )


def attach_rate_names(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds ``rate_code_name`` by ``rate_code_id``; the trip keeps its own code."""
    return lookup(
        trips, lookups.rate_codes, "rate_code_id", "rate_code_id",
        {"rate_code_name": "rate_code_name"}, broadcast=lookups.small("rate_codes"),
    )


def attach_zones(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds pickup_ and dropoff_ borough, zone and service_zone by zone id."""
    small = lookups.small("zones")
    out = lookup(
        trips, lookups.zones, "pu_location_id", "location_id",
        {"borough": "pickup_borough", "zone": "pickup_zone", "service_zone": "pickup_service_zone"},
        broadcast=small,
    )
    return lookup(
        out, lookups.zones, "do_location_id", "location_id",
        {"borough": "dropoff_borough", "zone": "dropoff_zone", "service_zone": "dropoff_service_zone"},
        broadcast=small,
    )


def enrich(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """All lookup attributes at once."""
    return attach_zones(attach_rate_names(attach_payment_names(trips, lookups), lookups), lookups)
