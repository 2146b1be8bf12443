"""Incremental refresh jobs: window replacement, backfill, full refresh, resume.

Each job builds its tables under a fresh workspace, runs the steps a scheduled
run would, and returns the resulting table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.jobs import common
from farebox.functions.datetimes import ts_literal
from farebox.jobs.sources import RUN_TIME, landed
from farebox.operators import reports as rpt
from farebox.operators.staging import stage_trips
from farebox.plans.ingest import DEFAULT_TAXI_TYPES, ingest_trips
from farebox.plans.trips import (
    TripWarehouse,
    backfill_by_month,
    read_raw,
    rebuild_all,
    refresh_downstream,
    stage_window,
)
from farebox.sinks.tables import (
    prepare_time_window,
    read_day_table,
    replace_date_window,
    replace_time_window,
)
from farebox.sources.monthly import scan_landed_tables


def _extracted_before(raw: DataFrame, when: dt.datetime) -> DataFrame:
    return raw.where(F.col("extracted_at") < ts_literal(when))


def replace_time_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the span from early extractions, then replace the window
    [2024-02-01 12:00, 2024-02-15) with a staging of all extractions."""
    wh = TripWarehouse(storage.new_workspace(spark, "time-window"))
    raw, lk = common.raw(spark, data_dir), common.lookups(spark, data_dir)
    old = stage_trips(_extracted_before(raw, dt.datetime(2024, 3, 1)), lk, common.SPAN_START, common.SPAN_END)
    replace_time_window(old, wh.staged, common.SPAN_START, common.SPAN_END)
    start, end = dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 2, 15)
    replace_time_window(stage_trips(raw, lk, start, end), wh.staged, start, end)
    return read_day_table(spark, wh.staged)


def replace_date_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the span from early extractions, then replace February's days
    with a report over all extractions; emptied days are removed."""
    wh = TripWarehouse(storage.new_workspace(spark, "date-window"))
    raw, lk = common.raw(spark, data_dir), common.lookups(spark, data_dir)
    table = wh.report("trips_report")
    early = stage_trips(_extracted_before(raw, dt.datetime(2024, 3, 1)), lk, common.SPAN_START, common.SPAN_END)
    replace_date_window(rpt.trips_report(early), table, common.SPAN_START, common.SPAN_END)
    start, end = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    fresh = rpt.trips_report(stage_trips(raw, lk, start, end))
    replace_date_window(fresh, table, start, end)
    return read_day_table(spark, table).select(
        "trip_date", "taxi_type", "payment_type_name", "trip_count", "total_revenue"
    )


def backfill_trips_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage January to June 2024 one month window at a time into one table."""
    wh = TripWarehouse(storage.new_workspace(spark, "backfill"))
    backfill_by_month(common.raw(spark, data_dir), common.lookups(spark, data_dir), wh,
                      common.SPAN_START, common.SPAN_END)
    return read_day_table(spark, wh.staged)


def full_refresh_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the three reports from 2022-01-01 on, discarding
    whatever the tables held before, and run every check."""
    wh = TripWarehouse(storage.new_workspace(spark, "full-refresh"))
    raw, lk = common.raw(spark, data_dir), common.lookups(spark, data_dir)
    # An earlier, narrower state of the tables that the refresh must discard.
    refresh_downstream(raw, lk, wh, dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1),
                       stop_on_check_failure=False)
    result = rebuild_all(raw, lk, wh, dt.datetime(2022, 1, 1), common.SPAN_END)
    result.check_table(spark).collect()
    return read_day_table(spark, wh.staged)


def resume_interrupted_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A staging window replacement stops after writing some days; running it
    again completes it as if it had run once."""
    wh = TripWarehouse(storage.new_workspace(spark, "resume"))
    raw, lk = common.raw(spark, data_dir), common.lookups(spark, data_dir)
    start_rows = _extracted_before(raw, dt.datetime(2024, 4, 1))
    replace_time_window(stage_trips(start_rows, lk, common.SPAN_START, common.SPAN_END),
                        wh.staged, common.SPAN_START, common.SPAN_END)
    start, end = dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 20, 18)
    stopped = prepare_time_window(stage_trips(raw, lk, start, end), wh.staged, start, end)
    stopped.publish(stopped.days[:4])
    stage_window(raw, lk, wh, start, end)
    return read_day_table(spark, wh.staged)


def refresh_trips_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end for [2024-03-01, 2024-04-01): ingest March and April, stage
    the window, rebuild the three reports' days, check every table; returns
    the trips report's March rows.

    Failing checks are recorded and reported; the registered run continues
    past them because the landed data is known to carry values the staging
    checks flag (negative tolls, unknown zones, for-hire types).
    """
    wh = TripWarehouse(storage.new_workspace(spark, "refresh"))
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    scan = scan_landed_tables(landed(spark, data_dir), DEFAULT_TAXI_TYPES, start, end)
    ingest_trips(spark, scan, wh.raw_path, RUN_TIME)
    result = refresh_downstream(read_raw(spark, wh), common.lookups(spark, data_dir), wh, start, end,
                                stop_on_check_failure=False)
    result.check_table(spark).collect()
    report = read_day_table(spark, wh.report("trips_report"))
    return report.where((F.col("trip_date") >= F.lit(start.date())) & (F.col("trip_date") < F.lit(end.date())))
