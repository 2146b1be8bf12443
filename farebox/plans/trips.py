"""The trip pipeline: raw -> staged -> three daily reports, with checks.

A ``TripWarehouse`` names where each table lives.  Staging and the reports are
day-partitioned and refreshed one window at a time; each step writes its table
and then runs that table's declared checks over the whole table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.datetimes import Moment, as_datetime, days_covering, in_time_window, widen_to_days
from farebox.operators import reports as rpt
from farebox.operators.enrich import Lookups
from farebox.operators.staging import stage_trips
from farebox.quality import suites
from farebox.quality.checks import run_checks, with_table_name
from farebox.quality.incremental import check_incrementally
from farebox.schema import (
    BOROUGH_REPORT_SCHEMA,
    CHECK_RESULT_SCHEMA,
    RATE_CODE_REPORT_SCHEMA,
    RAW_SCHEMA,
    STAGED_SCHEMA,
    TRIPS_REPORT_SCHEMA,
)
from farebox.sinks.tables import (
    DayPartitionedTable,
    WindowReplacement,
    full_refresh,
    read_day_table,
    replace_date_window,
    replace_time_window,
)
from farebox import storage
from farebox.storage import read_parquet_or_empty

REPORT_BUILDERS = {
    "trips_report": (rpt.trips_report, TRIPS_REPORT_SCHEMA, suites.trips_report_checks),
    "borough_report": (rpt.borough_report, BOROUGH_REPORT_SCHEMA, suites.borough_report_checks),
    "rate_code_report": (rpt.rate_code_report, RATE_CODE_REPORT_SCHEMA, suites.rate_code_report_checks),
}


@dataclass(frozen=True)
class TripWarehouse:
    """Locations of the trip tables under one root folder."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_path(self) -> str:
        return self._p("raw_trips")

    @property
    def staged(self) -> DayPartitionedTable:
        return DayPartitionedTable(self._p("staged_trips"), STAGED_SCHEMA, "pickup_date", "pickup_datetime")

    def report(self, name: str) -> DayPartitionedTable:
        schema = REPORT_BUILDERS[name][1]
        return DayPartitionedTable(self._p(name), schema, "trip_date", None, small_days=True)

    def seed_path(self, name: str) -> str:
        return self._p(name)

    @property
    def player_stats_path(self) -> str:
        return self._p("player_stats")

    @property
    def check_results_path(self) -> str:
        """Every check result of every run, appended with the run time."""
        return self._p("check_results")


def current_warehouse(spark: SparkSession, root: str) -> TripWarehouse:
    """The warehouse that readers of ``root`` see: its newest complete generation.

    A full refresh builds a generation of its own beside the tables in use and then names it
    in ``generations``, so readers get all old or all new tables.  Without a full refresh the
    tables lie in ``root`` itself.
    """
    names = storage.list_children(spark, f"{root.rstrip('/')}/generations")
    return TripWarehouse(f"{root.rstrip('/')}/generation-{max(names)}" if names else root)


def new_generation(root: str) -> tuple[TripWarehouse, str]:
    """An empty warehouse beside the current one, and the file whose creation puts it in use."""
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    return TripWarehouse(f"{root.rstrip('/')}/generation-{stamp}"), f"{root.rstrip('/')}/generations/{stamp}"


def read_raw(spark: SparkSession, wh: TripWarehouse) -> DataFrame:
    """The warehouse's raw trips (empty if none were ingested)."""
    return read_parquet_or_empty(spark, wh.raw_path, RAW_SCHEMA)


def staging_check_results(staged: DataFrame) -> DataFrame:
    """The staged trips' declared checks over the whole table."""
    return run_checks(staged, suites.staging_checks())


def stage_window(
    raw: DataFrame,
    lookups: Lookups,
    wh: TripWarehouse,
    start: Moment,
    end: Moment,
) -> tuple[WindowReplacement, DataFrame]:
    """Replace the staged rows with pickup in ``[start, end)``, then check the
    whole staged table.  Returns the replacement summary and check results."""
    spark = raw.sparkSession
    fresh = stage_trips(raw, lookups, start, end)
    done = replace_time_window(fresh, wh.staged, start, end)
    checks = check_incrementally(spark, wh.staged, suites.staging_checks())
    return done, checks


def staged_days(spark: SparkSession, wh: TripWarehouse, start: Moment, end: Moment) -> DataFrame:
    """Staged rows of the whole days covering ``[start, end)``; the day filter
    prunes partitions, the time filter is pushed into the scan."""
    first, last_excl = widen_to_days(start, end)
    stored = read_parquet_or_empty(spark, wh.staged.path, wh.staged.stored_schema)
    return stored.where(
        (F.col("pickup_date") >= F.lit(first)) & (F.col("pickup_date") < F.lit(last_excl))
        & in_time_window("pickup_datetime", first, last_excl)
    ).select(*STAGED_SCHEMA.fieldNames())


def report_window(
    spark: SparkSession, wh: TripWarehouse, name: str, start: Moment, end: Moment
) -> tuple[WindowReplacement, DataFrame]:
    """Rebuild one report's days for the window from the staged table, then
    check the whole report table."""
    build, _, checks = REPORT_BUILDERS[name]
    first, last_excl = widen_to_days(start, end)
    fresh = build(staged_days(spark, wh, first, last_excl))
    done = replace_date_window(fresh, wh.report(name), first, last_excl)
    results = check_incrementally(spark, wh.report(name), checks())
    return done, results


def has_failures(results: DataFrame) -> bool:
    """Whether any check result did not pass (reads at most one row)."""
    return results.where(~F.col("passed")).limit(1).count() > 0


@dataclass
class RefreshResult:
    """Outcome of an end-to-end run: every check result, source files left out and where it stopped."""

    checks: list[DataFrame] = field(default_factory=list)
    stopped_after: str | None = None
    skipped_files: list[tuple[str, str]] = field(default_factory=list)

    def check_table(self, spark: SparkSession) -> DataFrame:
        out = None
        for df in self.checks:
            out = df if out is None else out.unionByName(df)
        if out is None:
            return with_table_name(spark.createDataFrame([], CHECK_RESULT_SCHEMA), "none")
        return out


def refresh_downstream(
    raw: DataFrame,
    lookups: Lookups,
    wh: TripWarehouse,
    start: Moment,
    end: Moment,
    *,
    stop_on_check_failure: bool = True,
    result: RefreshResult | None = None,
) -> RefreshResult:
    """Stage the window, then rebuild the three reports' days, checking each
    table after its write.  With ``stop_on_check_failure`` a failing check
    stops the steps that depend on the failing table."""
    spark = raw.sparkSession
    result = result or RefreshResult()
    _, staged_checks = stage_window(raw, lookups, wh, start, end)
    result.checks.append(with_table_name(staged_checks, "staged"))
    if stop_on_check_failure and has_failures(staged_checks):
        result.stopped_after = "staged"
        return result
    for name in REPORT_BUILDERS:
        _, checks = report_window(spark, wh, name, start, end)
        result.checks.append(with_table_name(checks, name))
    return result


def rebuild_all(
    raw: DataFrame,
    lookups: Lookups,
    wh: TripWarehouse,
    earliest: Moment,
    end: Moment,
) -> RefreshResult:
    """Full refresh: rebuild staging and the reports from scratch over
    ``[earliest, end)``; days outside the range are discarded."""
    spark = raw.sparkSession
    result = RefreshResult()
    full_refresh(stage_trips(raw, lookups, earliest, end), wh.staged)
    staged = read_day_table(spark, wh.staged)
    result.checks.append(with_table_name(check_incrementally(spark, wh.staged, suites.staging_checks()), "staged"))
    for name, (build, _, checks) in REPORT_BUILDERS.items():
        full_refresh(build(staged), wh.report(name))
        result.checks.append(with_table_name(check_incrementally(spark, wh.report(name), checks()), name))
    return result


def month_windows(start: Moment, end: Moment) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive month windows covering ``[start, end)``, clipped to it."""
    if not days_covering(start, end):
        return []
    s, e = as_datetime(start), as_datetime(end)
    out, cur = [], s
    while cur < e:
        nxt = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        out.append((cur, min(nxt, e)))
        cur = nxt
    return out


def unharmed_windows(start: Moment, end: Moment, harmed: set[tuple[int, int]]) -> list[tuple[dt.datetime, dt.datetime]]:
    """``[start, end)`` without the harmed months, in as few windows as possible."""
    out = []
    for s, e in month_windows(start, end):
        if (s.year, s.month) in harmed:
            continue
        if out and out[-1][1] == s:
            s = out.pop()[0]
        out.append((s, e))
    return out


def backfill_by_month(
    raw: DataFrame, lookups: Lookups, wh: TripWarehouse, start: Moment, end: Moment
) -> list[WindowReplacement]:
    """Stage ``[start, end)`` one month window at a time into one staged table.

    The result equals one run over the whole range because the dedup key
    holds the pickup time, so no key spans two windows.
    """
    return [
        stage_window(raw, lookups, wh, s, e)[0] for s, e in month_windows(start, end)
    ]
