"""Daily reports and other rollups of staged trips.

Every report is one ``groupBy().agg()``: Spark aggregates partially on the map
side, so a hot group (one busy zone, one dominant payment type) is combined
before the shuffle and never lands whole on one reducer.  Money sums and means
are exact (see ``functions.money``), so results do not depend on partitioning.

Grouping keys that default a NULL label (``Unknown``, ``unknown``) group by the
defaulted expression, so a NULL and a literal label merge into one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.datetimes import Moment, in_time_window
from farebox.functions.money import exact_mean, exact_sum, hundredths

# Payment names exempt from the reasonable-average-fare rule.
FARE_RULE_EXEMPT_PAYMENTS = ["dispute", "unknown", "voided_trip"]


def trip_date() -> Column:
    """The reporting day: the date of the pickup time."""
    return F.to_date(F.col("pickup_datetime")).alias("trip_date")


def _window(staged: DataFrame, start: Moment | None, end: Moment | None) -> DataFrame:
    if start is None or end is None:
        return staged
    return staged.where(in_time_window("pickup_datetime", start, end))


def trips_report(staged: DataFrame, start: Moment | None = None, end: Moment | None = None) -> DataFrame:
    """By day, taxi type and payment name (NULL is its own group): counts,
    exact sums and exact rounded means."""
    return (
        _window(staged, start, end)
        .groupBy(trip_date(), F.col("taxi_type"), F.col("payment_type_name"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("passenger_count").alias("total_passengers"),
            exact_sum("fare_amount").alias("total_fare"),
            exact_sum("tip_amount").alias("total_tip"),
            exact_sum("tolls_amount").alias("total_tolls"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("fare_amount").alias("avg_fare"),
            exact_mean("tip_amount").alias("avg_tip"),
            exact_mean("trip_distance").alias("avg_distance"),
            exact_mean("trip_duration_minutes").alias("avg_duration_minutes"),
            exact_mean("passenger_count").alias("avg_passengers"),
        )
    )


def borough_report(staged: DataFrame, start: Moment | None = None, end: Moment | None = None) -> DataFrame:
    """By day, pickup borough, dropoff borough and taxi type; a NULL borough
    becomes 'Unknown' and merges with zones whose borough is 'Unknown'."""
    return (
        _window(staged, start, end)
        .groupBy(
            trip_date(),
            F.coalesce(F.col("pickup_borough"), F.lit("Unknown")).alias("pickup_borough"),
            F.coalesce(F.col("dropoff_borough"), F.lit("Unknown")).alias("dropoff_borough"),
            F.col("taxi_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            exact_mean("fare_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
            exact_mean("trip_duration_minutes").alias("avg_duration_minutes"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )


def rate_code_report(staged: DataFrame, start: Moment | None = None, end: Moment | None = None) -> DataFrame:
    """By day, taxi type and rate name; a NULL name becomes 'unknown' and
    merges with the code whose name is 'unknown'."""
    return (
        _window(staged, start, end)
        .groupBy(
            trip_date(),
            F.col("taxi_type"),
            F.coalesce(F.col("rate_code_name"), F.lit("unknown")).alias("rate_code_name"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            exact_mean("fare_amount").alias("avg_fare"),
            exact_mean("trip_distance").alias("avg_distance"),
            exact_mean("tip_amount").alias("avg_tip"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )


def monthly_revenue(staged: DataFrame) -> DataFrame:
    """By month of pickup and taxi type: trips, revenue, tips and mean fare."""
    return staged.groupBy(
        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month_start"),
        F.col("taxi_type"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("tip_amount").alias("total_tip"),
        exact_mean("fare_amount").alias("avg_fare"),
    )


def hourly_zone_demand(staged: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour of day, with active days and mean duration."""
    return staged.groupBy(
        F.col("pu_location_id"), F.hour("pickup_datetime").alias("hour")
    ).agg(
        F.max("pickup_zone").alias("pickup_zone"),
        F.count(F.lit(1)).alias("trip_count"),
        F.count_distinct(F.to_date("pickup_datetime")).alias("days_active"),
        exact_mean("trip_duration_minutes").alias("avg_duration_minutes"),
    ).select(
        "pu_location_id", "pickup_zone", F.col("hour").cast("int").alias("hour"),
        "trip_count", "days_active", "avg_duration_minutes",
    )


def zone_pair_flows(staged: DataFrame) -> DataFrame:
    """Origin-destination flows by taxi type: trips, revenue, mean distance."""
    return staged.groupBy("pu_location_id", "do_location_id", "taxi_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("trip_distance").alias("avg_distance"),
    )


def top_zone_pairs(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest zone pairs of each pickup month, ties by ids ascending.

    ``rank <= k`` over ``row_number`` lets Spark cut each month to ``k`` rows
    per map task before the shuffle.
    """
    counts = (
        staged.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(
            F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month_start"),
            "pu_location_id",
            "do_location_id",
        )
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    w = Window.partitionBy("month_start").orderBy(
        F.col("trip_count").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month_start", F.col("rank").cast("int").alias("rank"),
                "pu_location_id", "do_location_id", "trip_count")
    )


def tip_rate_by_payment(staged: DataFrame) -> DataFrame:
    """Share of tipped trips and tip-to-fare ratio per payment name and taxi type."""
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") > 0)
    tip_h = F.sum(F.when(both, hundredths("tip_amount")))
    fare_h = F.sum(F.when(both, hundredths("fare_amount")))
    return staged.groupBy("payment_type_name", "taxi_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.count("tip_amount").alias("tip_known_trips"),
        (tip_h.cast("double") / fare_h.cast("double")).alias("tip_fare_ratio"),
    )


def fare_per_mile_by_borough(staged: DataFrame, min_distance: float = 0.5) -> DataFrame:
    """Fare per mile by pickup day and borough, over trips of at least
    ``min_distance`` miles with a known fare."""
    trips = staged.where((F.col("trip_distance") >= min_distance) & F.col("fare_amount").isNotNull())
    return trips.groupBy(
        trip_date(), F.coalesce(F.col("pickup_borough"), F.lit("Unknown")).alias("pickup_borough")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
    )


def airport_trip_share(staged: DataFrame, airport_service_zone: str = "Airports") -> DataFrame:
    """Daily share of trips that start or end in an airport service zone."""
    airport = F.coalesce(
        (F.col("pickup_service_zone") == airport_service_zone)
        | (F.col("dropoff_service_zone") == airport_service_zone),
        F.lit(False),
    )
    revenue_h = F.sum(F.when(airport, hundredths("total_amount")))
    return staged.groupBy(trip_date(), "taxi_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(airport).alias("airport_trips"),
        (F.count_if(airport) / F.count(F.lit(1))).alias("airport_share"),
        F.coalesce(revenue_h / F.lit(100.0), F.lit(0.0)).alias("airport_revenue"),
    )


def vendor_daily_summary(staged: DataFrame) -> DataFrame:
    """Daily trips, revenue and data gaps per vendor (NULL vendor is a group)."""
    return staged.groupBy(trip_date(), "vendor_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_trips"),
        F.count_if(F.col("pickup_zone").isNull() | F.col("dropoff_zone").isNull()).alias(
            "unmatched_zone_trips"
        ),
    )


def top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """Payment names ranked by total trips in a trips report (ties by name,
    NULL last); at most ``k`` rows.

    ``orderBy().limit(k)`` runs as a top-k per partition merged into one, so
    only ``k`` rows per task travel; the rank is numbered over those rows.
    """
    totals = report.groupBy("payment_type_name").agg(F.sum("trip_count").alias("trip_count"))
    order = [F.col("trip_count").desc(), F.col("payment_type_name").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        "payment_type_name", "trip_count", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def daily_money_totals(raw: DataFrame) -> DataFrame:
    """Exact daily fare and tip sums and means over raw trips with a pickup."""
    return (
        raw.where(F.col("pickup_datetime").isNotNull())
        .groupBy(trip_date())
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            exact_sum("fare_amount").alias("fare_sum"),
            exact_sum("tip_amount").alias("tip_sum"),
            exact_mean("fare_amount").alias("fare_mean"),
            exact_mean("tip_amount").alias("tip_mean"),
        )
    )
