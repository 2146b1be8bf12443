"""Trip jobs: filters, dedup, lookups, staging and the reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.datetimes import duration_minutes
from farebox.jobs import common
from farebox.operators import reports as rpt
from farebox.operators.clean import in_window, valid_trips
from farebox.operators.dedup import keep_latest
from farebox.operators.enrich import attach_payment_names, attach_rate_names, attach_zones
from farebox.plans.trips import REPORT_BUILDERS, TripWarehouse
from farebox.quality.checks import run_checks
from farebox.quality.suites import staging_checks
from farebox.sinks.tables import read_day_table, replace_date_window, replace_time_window


def window_filter_job(spark: SparkSession, data_dir: str,
                      start=dt.datetime(2024, 1, 8), end=dt.datetime(2024, 1, 15)) -> DataFrame:
    """Raw trips with pickup in a half-open window, unchanged, repeats kept."""
    return in_window(common.raw(spark, data_dir), "pickup_datetime", start, end)


def valid_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing the staging validity rules."""
    return valid_trips(common.raw(spark, data_dir))


def keep_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per trip key: the latest extraction, fixed tie order."""
    return keep_latest(common.raw(spark, data_dir))


def trip_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minutes of every raw trip."""
    raw = common.raw(spark, data_dir)
    return raw.select(
        "pickup_datetime", "dropoff_datetime",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
    )


def payment_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with their payment method name."""
    return attach_payment_names(common.raw(spark, data_dir), common.lookups(spark, data_dir))


def rate_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with their rate code name."""
    return attach_rate_names(common.raw(spark, data_dir), common.lookups(spark, data_dir))


def zone_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with pickup and dropoff borough, zone and service zone."""
    return attach_zones(common.raw(spark, data_dir), common.lookups(spark, data_dir))


def stage_trips_job(spark: SparkSession, data_dir: str,
                    start=common.SPAN_START, end=common.SPAN_END) -> DataFrame:
    """Stage ``[start, end)`` into a staged table, check it, and read it back."""
    wh = TripWarehouse(storage.new_workspace(spark, "stage"))
    fresh = common.staged(spark, data_dir, start, end)
    replace_time_window(fresh, wh.staged, start, end)
    table = read_day_table(spark, wh.staged)
    run_checks(table, staging_checks()).collect()
    return table


def _report_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one report over the span, replace its days in a report table, check it, read it back."""
    build, _, checks = REPORT_BUILDERS[name]
    wh = TripWarehouse(storage.new_workspace(spark, name))
    report = build(common.staged(spark, data_dir))
    replace_date_window(report, wh.report(name), common.SPAN_START, common.SPAN_END)
    table = read_day_table(spark, wh.report(name))
    run_checks(table, checks()).collect()
    return table


def trips_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue by taxi type and payment method."""
    return _report_job(spark, data_dir, "trips_report")


def borough_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue by pickup and dropoff borough and taxi type."""
    return _report_job(spark, data_dir, "borough_report")


def rate_code_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, fares and tips by taxi type and rate code name."""
    return _report_job(spark, data_dir, "rate_code_report")


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue, tips and mean fare by taxi type."""
    return rpt.monthly_revenue(common.staged(spark, data_dir))


def hourly_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day, with active days and mean duration."""
    return rpt.hourly_zone_demand(common.staged(spark, data_dir))


def zone_pair_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination flows by taxi type: trips, revenue and mean distance."""
    return rpt.zone_pair_flows(common.staged(spark, data_dir))


def top_zone_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest zone pairs of each month."""
    return rpt.top_zone_pairs(common.staged(spark, data_dir), k=20)


def tip_rate_by_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tipped trips and tip-to-fare ratio per payment method and taxi type."""
    return rpt.tip_rate_by_payment(common.staged(spark, data_dir))


def fare_per_mile_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile by pickup day and borough over trips of at least half a mile."""
    return rpt.fare_per_mile_by_borough(common.staged(spark, data_dir))


def airport_trip_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share and revenue of trips touching an airport service zone, by taxi type."""
    return rpt.airport_trip_share(common.staged(spark, data_dir))


def vendor_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and data gaps per vendor."""
    return rpt.vendor_daily_summary(common.staged(spark, data_dir))


def top_payment_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods ranked by trips over the daily trips report."""
    return rpt.top_payment_types(rpt.trips_report(common.staged(spark, data_dir)), k=10)


def daily_money_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily fare and tip sums and means over the raw trips."""
    return rpt.daily_money_totals(common.raw(spark, data_dir))


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, staged and report tables, one row per table.

    Each count is a distributed aggregate; nothing is collected.
    """
    raw = common.raw(spark, data_dir)
    staged = common.staged(spark, data_dir)
    tables = [
        ("raw", raw),
        ("staged", staged),
        ("trips_report", rpt.trips_report(staged)),
        ("borough_report", rpt.borough_report(staged)),
        ("rate_code_report", rpt.rate_code_report(staged)),
    ]
    out = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out
