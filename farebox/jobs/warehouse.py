"""Jobs on a stored trip warehouse: checks, partial and full refreshes.

Each job first builds the warehouse as earlier runs left it, in a workspace of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.datetimes import ts_literal
from farebox.functions.money import exact_sum
from farebox.jobs import common
from farebox.jobs.sources import RUN_TIME, landed
from farebox.operators.players import player_stats
from farebox.plans.changes import refresh_changed_days
from farebox.plans.ingest import DEFAULT_TAXI_TYPES
from farebox.plans.refresh import refresh_from_scan
from farebox.plans.stored_checks import check_stored_tables
from farebox.plans.trips import (
    TripWarehouse,
    current_warehouse,
    new_generation,
    rebuild_all,
    refresh_downstream,
    stage_window,
)
from farebox.sinks.tables import append_table, read_day_table, replace_table
from farebox.sources.monthly import scan_landed_tables
from farebox.sources.tables import read_player_profiles


def _extracted_before(raw: DataFrame, when: dt.datetime) -> DataFrame:
    return raw.where(F.col("extracted_at") < ts_literal(when))


def refresh_around_stopped_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per day, staged and reported, after a March refresh stopped before its
    reports, its neighbours ran, and it ran again."""
    wh = TripWarehouse(storage.new_workspace(spark, "stopped-run"))
    raw, lookups = common.raw(spark, data_dir), common.lookups(spark, data_dir)
    rebuild_all(_extracted_before(raw, dt.datetime(2024, 4, 1)), lookups, wh, common.SPAN_START, common.SPAN_END)
    window = dt.datetime(2024, 3, 5, 12), dt.datetime(2024, 3, 20, 12)
    stage_window(_extracted_before(raw, dt.datetime(2024, 5, 1)), lookups, wh, *window)
    for start, end in (
        (dt.datetime(2024, 2, 20), window[0]),
        (window[1], dt.datetime(2024, 4, 1)),
        window,
    ):
        refresh_downstream(raw, lookups, wh, start, end, stop_on_check_failure=False)
    staged = read_day_table(spark, wh.staged).groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count("*").alias("staged_trips"), exact_sum("total_amount").alias("staged_revenue")
    )
    reported = read_day_table(spark, wh.report("trips_report")).groupBy("trip_date").agg(
        F.sum("trip_count").alias("report_trips"), exact_sum("total_revenue").alias("report_revenue")
    )
    return staged.join(reported, "trip_date", "left")


def check_stored_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks on the stored tables after another job appended June's staged trips again."""
    wh = TripWarehouse(storage.new_workspace(spark, "stored-checks"))
    lookups = common.lookups(spark, data_dir)
    for name, table in (("payment_types", lookups.payments), ("rate_codes", lookups.rate_codes), ("taxi_zones", lookups.zones)):
        replace_table(table, wh.seed_path(name))
    replace_table(player_stats(read_player_profiles(spark, data_dir)), wh.player_stats_path)
    rebuild_all(common.raw(spark, data_dir), lookups, wh, common.SPAN_START, common.SPAN_END)
    june = read_day_table(spark, wh.staged).where(F.col("pickup_datetime") >= ts_literal(dt.datetime(2024, 6, 1)))
    append_table(wh.staged.with_day(june), wh.staged.path, wh.staged.partition_column)
    return check_stored_tables(spark, wh)


def refresh_changed_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pickup day's trips and revenue moved when the extraction runs from June on arrived."""
    wh = TripWarehouse(storage.new_workspace(spark, "changed-days"))
    raw, lookups = common.raw(spark, data_dir), common.lookups(spark, data_dir)
    since = dt.datetime(2024, 6, 1)
    rebuild_all(_extracted_before(raw, since), lookups, wh, common.SPAN_START, common.SPAN_END)
    changes = refresh_changed_days(raw, lookups, wh, common.SPAN_START, common.SPAN_END, since)
    check_stored_tables(spark, wh)
    return changes


def full_refresh_from_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips report after all tables were rebuilt from the landed files, discarding what they held."""
    root = storage.new_workspace(spark, "first-run")
    lookups = common.lookups(spark, data_dir)
    rebuild_all(common.raw(spark, data_dir), lookups, TripWarehouse(root), common.SPAN_START, common.SPAN_END)
    start, end = dt.datetime(2022, 1, 1), dt.datetime(2024, 7, 1)
    scan = scan_landed_tables(landed(spark, data_dir), DEFAULT_TAXI_TYPES, start, end)
    wh, in_use = new_generation(root)
    refresh_from_scan(spark, scan, lookups, wh, start, end, RUN_TIME, stop_on_check_failure=False, full_refresh=True)
    storage.touch(spark, in_use)
    return read_day_table(spark, current_warehouse(spark, root).report("trips_report"))
