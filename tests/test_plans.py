"""Plan shape and invariance properties of staging and the window sinks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyspark.sql.functions as F

from farebox.functions.datetimes import ts_literal
from farebox.jobs import common
from farebox.operators import reports as rpt
from farebox.plans.trips import TripWarehouse
from farebox.sinks.tables import prepare_time_window, read_day_table, replace_time_window
from farebox.operators.staging import stage_trips
from tests.frames import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan_broadcasts_lookups_and_shuffles_once(spark, sf001):
    staged = common.staged(spark, sf001)
    plan = _plan(staged)
    assert plan.count("BroadcastHashJoin") == 4
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(pickup_datetime)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_reads_only_what_staging_needs(spark, sf001):
    report = rpt.trips_report(common.staged(spark, sf001))
    plan = _plan(report)
    assert "HashAggregate" in plan and "partial_count" in plan
    assert "payment_type_name" in plan


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001):
    base = rpt.trips_report(common.staged(spark, sf001)).toPandas()
    before_tz = spark.conf.get("spark.sql.session.timeZone")
    before_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        raw = common.raw(spark, sf001).repartition(5)
        other = rpt.trips_report(stage_trips(raw, common.lookups(spark, sf001), common.SPAN_START, common.SPAN_END))
        assert_same_rows(other, base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before_tz)
        spark.conf.set("spark.sql.shuffle.partitions", before_parts)


def test_window_rerun_and_adjacent_windows(spark, sf001):
    raw, lk = common.raw(spark, sf001), common.lookups(spark, sf001)
    a, b, c = dt.datetime(2024, 2, 3, 6), dt.datetime(2024, 2, 9, 15), dt.datetime(2024, 2, 20, 23)
    base = stage_trips(raw.where(F.col("extracted_at") < ts_literal(dt.datetime(2024, 2, 10))), lk,
                       common.SPAN_START, common.SPAN_END)
    one = TripWarehouse(tempfile.mkdtemp(prefix="farebox-one-"))
    two = TripWarehouse(tempfile.mkdtemp(prefix="farebox-two-"))
    for wh in (one, two):
        replace_time_window(base, wh.staged, common.SPAN_START, common.SPAN_END)
    replace_time_window(stage_trips(raw, lk, a, c), one.staged, a, c)
    replace_time_window(stage_trips(raw, lk, a, b), two.staged, a, b)
    replace_time_window(stage_trips(raw, lk, b, c), two.staged, b, c)
    combined = read_day_table(spark, one.staged).toPandas()
    assert_same_rows(read_day_table(spark, two.staged), combined)
    replace_time_window(stage_trips(raw, lk, a, c), one.staged, a, c)
    assert_same_rows(read_day_table(spark, one.staged), combined)


def test_interrupted_window_is_partial_then_repaired(spark, sf001):
    raw, lk = common.raw(spark, sf001), common.lookups(spark, sf001)
    start, end = dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 20, 18)
    old = stage_trips(raw.where(F.col("extracted_at") < ts_literal(dt.datetime(2024, 3, 12))), lk,
                      common.SPAN_START, common.SPAN_END)
    wh = TripWarehouse(tempfile.mkdtemp(prefix="farebox-resume-"))
    replace_time_window(old, wh.staged, common.SPAN_START, common.SPAN_END)
    fresh = stage_trips(raw, lk, start, end)
    stopped = prepare_time_window(fresh, wh.staged, start, end)
    stopped.publish(stopped.days[:3])
    s, e = ts_literal(start), ts_literal(end)
    outside = old.where(~((F.col("pickup_datetime") >= s) & (F.col("pickup_datetime") < e)))
    expected = outside.unionByName(fresh).toPandas()
    partial = read_day_table(spark, wh.staged).toPandas()
    assert len(partial) != len(expected) or not partial.equals(expected)
    done = replace_time_window(fresh, wh.staged, start, end)
    assert done.completed == 1
    assert_same_rows(read_day_table(spark, wh.staged), expected)
    replace_time_window(fresh, wh.staged, start, end)
    assert_same_rows(read_day_table(spark, wh.staged), expected)


def test_incremental_checks_equal_a_full_scan(spark, sf001):
    from farebox.quality.checks import run_checks
    from farebox.quality.incremental import check_incrementally
    from farebox.quality.suites import staging_checks, trips_report_checks
    from farebox.sinks.tables import full_refresh, replace_date_window

    raw, lk = common.raw(spark, sf001), common.lookups(spark, sf001)
    wh = TripWarehouse(tempfile.mkdtemp(prefix="farebox-incr-"))

    def same(table, checks):
        got = check_incrementally(spark, table, checks).toPandas()
        assert_same_rows(run_checks(read_day_table(spark, table), checks), got)

    early = raw.where(F.col("extracted_at") < ts_literal(dt.datetime(2024, 2, 1)))
    done = replace_time_window(stage_trips(early, lk, common.SPAN_START, common.SPAN_END),
                               wh.staged, common.SPAN_START, common.SPAN_END)
    same(wh.staged, staging_checks())
    a, b = dt.datetime(2024, 1, 20, 6), dt.datetime(2024, 2, 10)
    done = replace_time_window(stage_trips(raw, lk, a, b), wh.staged, a, b)
    same(wh.staged, staging_checks())
    # A window whose new rows leave two whole days empty.
    c, d = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 7)
    done = replace_time_window(stage_trips(raw.where(F.lit(False)), lk, c, d), wh.staged, c, d)
    assert len(done.removed_days) == 2
    same(wh.staged, staging_checks())
    # A narrower rebuild drops days the counts still hold.
    full_refresh(stage_trips(raw, lk, dt.datetime(2024, 5, 1), common.SPAN_END), wh.staged)
    same(wh.staged, staging_checks())
    report = wh.report("trips_report")
    done = replace_date_window(rpt.trips_report(read_day_table(spark, wh.staged)), report,
                               common.SPAN_START, common.SPAN_END)
    same(report, trips_report_checks())
