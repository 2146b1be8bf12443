"""Window replacement, backfill, full refresh and resume jobs at sf0.01 and
on the odd tables.

Each stored result is compared with the same rows stated declaratively
(staging or a report computed in memory, with no sink involved).
"""

from __future__ import annotations

import datetime as dt
import os

import pyspark.sql.functions as F
import pytest

from farebox.functions.datetimes import ts_literal
from farebox.jobs import common, windows
from farebox.operators import reports as rpt
from farebox.operators.staging import stage_trips
from tests.conftest import data_root
from tests.frames import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(data_root(), request.param)


def _before(raw, when):
    return raw.where(F.col("extracted_at") < ts_literal(when))


def _outside(df, start, end):
    s, e = ts_literal(start), ts_literal(end)
    return df.where(~((F.col("pickup_datetime") >= s) & (F.col("pickup_datetime") < e)))


def test_replace_time_window_keeps_boundary_rows(spark, sf001):
    raw, lk = common.raw(spark, sf001), common.lookups(spark, sf001)
    start, end = dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 2, 15)
    old = stage_trips(_before(raw, dt.datetime(2024, 3, 1)), lk, common.SPAN_START, common.SPAN_END)
    expected = _outside(old, start, end).unionByName(stage_trips(raw, lk, start, end))
    got = windows.replace_time_window_job(spark, sf001)
    assert_same_rows(got, expected.toPandas())
    morning = got.where(
        (F.to_date("pickup_datetime") == F.lit(dt.date(2024, 2, 1))) & (F.hour("pickup_datetime") < 12)
    )
    assert morning.count() > 0


def test_replace_date_window_drops_old_days_of_window(spark, sf001):
    raw, lk = common.raw(spark, sf001), common.lookups(spark, sf001)
    early = stage_trips(_before(raw, dt.datetime(2024, 3, 1)), lk, common.SPAN_START, common.SPAN_END)
    old = rpt.trips_report(early).where(
        (F.col("trip_date") < F.lit(dt.date(2024, 2, 1))) | (F.col("trip_date") >= F.lit(dt.date(2024, 3, 1)))
    )
    new = rpt.trips_report(stage_trips(raw, lk, dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)))
    cols = ["trip_date", "taxi_type", "payment_type_name", "trip_count", "total_revenue"]
    expected = old.select(*cols).unionByName(new.select(*cols))
    assert_same_rows(windows.replace_date_window_job(spark, sf001), expected.toPandas())


def test_backfill_by_month_equals_one_run(spark, sf001):
    expected = common.staged(spark, sf001)
    assert_same_rows(windows.backfill_trips_by_month_job(spark, sf001), expected.toPandas())


def test_full_refresh_equals_staging_of_whole_history(spark, sf001):
    expected = common.staged(spark, sf001, dt.datetime(2022, 1, 1), common.SPAN_END)
    assert_same_rows(windows.full_refresh_trips_job(spark, sf001), expected.toPandas())


def test_resumed_refresh_ends_as_one_complete_run(spark, sf001):
    raw, lk = common.raw(spark, sf001), common.lookups(spark, sf001)
    start, end = dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 20, 18)
    base = stage_trips(_before(raw, dt.datetime(2024, 4, 1)), lk, common.SPAN_START, common.SPAN_END)
    expected = _outside(base, start, end).unionByName(stage_trips(raw, lk, start, end))
    assert_same_rows(windows.resume_interrupted_refresh_job(spark, sf001), expected.toPandas())


def test_refresh_window_reports_march_from_ingested_rows(spark, sf001):
    from farebox.jobs import sources

    ingested = sources.ingest_trips_job(spark, sf001)
    lk = common.lookups(spark, sf001)
    staged = stage_trips(ingested, lk, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))
    expected = rpt.trips_report(staged)
    assert_same_rows(windows.refresh_trips_window_job(spark, sf001), expected.toPandas())
