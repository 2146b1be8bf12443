"""Jobs on a stored warehouse against the same tables computed in memory."""

from __future__ import annotations

import datetime as dt

import pyspark.sql.functions as F
import pytest

from farebox.functions.datetimes import ts_literal
from farebox.jobs import common, quality, sources, warehouse
from farebox.operators import reports as rpt
from farebox.operators.staging import stage_trips
from farebox.plans.changes import refresh_changed_days
from farebox.plans.trips import TripWarehouse, current_warehouse, rebuild_all
from farebox.quality import suites
from farebox.quality.checks import run_checks
from farebox.sinks.tables import read_day_table
from tests.frames import assert_same_rows

JUNE = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return common.raw(spark, sf0001)


@pytest.fixture(scope="module")
def lookups(spark, sf0001):
    return common.lookups(spark, sf0001)


def before(raw, when):
    return raw.where(F.col("extracted_at") < ts_literal(when))


def test_windows_around_a_stopped_run(spark, sf0001, raw, lookups):
    start, end = dt.datetime(2024, 2, 20), dt.datetime(2024, 4, 1)
    inside = (F.col("pickup_datetime") >= ts_literal(start)) & (F.col("pickup_datetime") < ts_literal(end))
    old = stage_trips(before(raw, dt.datetime(2024, 4, 1)), lookups, common.SPAN_START, common.SPAN_END)
    staged = old.where(~inside).unionByName(stage_trips(raw, lookups, start, end))
    expected = staged.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count("*").alias("staged_trips"), F.round(F.sum("total_amount"), 2).alias("staged_revenue")
    )
    expected = expected.withColumn("report_trips", F.col("staged_trips")).withColumn("report_revenue", F.col("staged_revenue"))
    assert_same_rows(warehouse.refresh_around_stopped_run_job(spark, sf0001), expected.toPandas())


def test_checks_see_rows_of_another_writer(spark, sf0001, raw, lookups):
    staged = stage_trips(raw, lookups, common.SPAN_START, common.SPAN_END)
    doubled = staged.unionByName(staged.where(F.col("pickup_datetime") >= ts_literal(JUNE)))
    got = warehouse.check_stored_tables_job(spark, sf0001)
    assert got.count() == 47
    columns = ["check_name", "column_name", "violations", "passed"]
    on_staging = run_checks(doubled, suites.staging_checks()).toPandas()
    assert_same_rows(got.where("table_name = 'staged_trips'").select(*columns), on_staging)
    others = quality.check_suite_job(spark, sf0001).where("table_name != 'staged'").toPandas()
    assert_same_rows(got.where("table_name != 'staged_trips'"), others)


def test_only_changed_days_are_refreshed(spark, raw, lookups, tmp_path):
    wh = TripWarehouse(str(tmp_path))
    rebuild_all(before(raw, JUNE), lookups, wh, common.SPAN_START, common.SPAN_END)
    old = read_day_table(spark, wh.staged).toPandas().astype(str)
    changes = refresh_changed_days(raw, lookups, wh, common.SPAN_START, common.SPAN_END, JUNE).toPandas()
    staged = stage_trips(raw, lookups, common.SPAN_START, common.SPAN_END)
    assert_same_rows(read_day_table(spark, wh.staged), staged.toPandas())
    assert_same_rows(read_day_table(spark, wh.report("trips_report")), rpt.trips_report(staged).toPandas())
    new = staged.toPandas().astype(str)

    def days(rows):
        grouped = rows.groupby(rows["pickup_datetime"].str[:10])
        return {day: sorted(map(tuple, found.to_numpy())) for day, found in grouped}

    was, now = days(old), days(new)
    moved = {day for day in was.keys() | now.keys() if was.get(day) != now.get(day)}
    assert moved and {str(day) for day in changes["trip_date"]} == moved
    assert dict(zip(changes["trip_date"].astype(str), changes["old_trips"], strict=True)) == {d: len(was.get(d, [])) for d in moved}
    again = refresh_changed_days(raw, lookups, wh, common.SPAN_START, common.SPAN_END, JUNE)
    assert again.count() == 0


def test_full_refresh_shows_only_rows_of_the_files(spark, sf0001, lookups):
    ingested = sources.ingest_trips_job(spark, sf0001)
    expected = rpt.trips_report(stage_trips(ingested, lookups, dt.datetime(2022, 1, 1), common.SPAN_END))
    assert_same_rows(warehouse.full_refresh_from_files_job(spark, sf0001), expected.toPandas())


def test_readers_see_the_newest_complete_generation(spark, tmp_path):
    assert current_warehouse(spark, str(tmp_path)).root == str(tmp_path)
    (tmp_path / "generation-2").mkdir()
    (tmp_path / "generations").mkdir()
    (tmp_path / "generations" / "1").touch()
    assert current_warehouse(spark, str(tmp_path)).root == f"{tmp_path}/generation-1"
