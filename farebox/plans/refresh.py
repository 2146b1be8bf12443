"""Refresh one pickup window from landed monthly files, end to end.

    python -m farebox.plans.refresh --sources s3://bucket/trip-data \\
        --seeds s3://bucket/seeds --warehouse s3://bucket/warehouse \\
        --start 2024-03-01 --end 2024-04-01

Steps, in dependency order: load the three lookup seeds strictly and check
them; ingest the window's monthly files (both end months) into the raw table;
stage the window; rebuild the three reports' days; check every table after
its write.  A failing check stops the steps that depend on the failing table
unless ``--keep-going`` is given.  Every check result is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox import storage
from farebox.functions.datetimes import Moment, ts_literal
from farebox.operators.enrich import Lookups
from farebox.plans.ingest import DEFAULT_TAXI_TYPES, ingest_trips
from farebox.plans.trips import (
    RefreshResult,
    TripWarehouse,
    has_failures,
    current_warehouse,
    new_generation,
    read_raw,
    rebuild_all,
    refresh_downstream,
    unharmed_windows,
)
from farebox.quality import suites
from farebox.quality.checks import run_checks, with_table_name
from farebox.schema import PAYMENT_SCHEMA, RATE_CODE_SCHEMA, ZONE_SCHEMA
from farebox.sinks.tables import append_table, replace_table
from farebox.sources.monthly import MonthlyScan, scan_monthly_files
from farebox.sources.seeds import load_seed

SEEDS = {
    "payment_types": (PAYMENT_SCHEMA, suites.payment_type_checks),
    "rate_codes": (RATE_CODE_SCHEMA, suites.rate_code_checks),
    "taxi_zones": (ZONE_SCHEMA, suites.taxi_zone_checks),
}


@dataclass
class SeedFiles:
    """Where each lookup seed lives (CSV with a header, or Parquet)."""

    payment_types: str
    rate_codes: str
    taxi_zones: str

    @classmethod
    def in_folder(cls, folder: str, extension: str = "parquet") -> "SeedFiles":
        base = folder.rstrip("/")
        return cls(*(f"{base}/{name}.{extension}" for name in SEEDS))


def load_checked_seeds(spark: SparkSession, seeds: SeedFiles, wh: TripWarehouse) -> tuple[Lookups, DataFrame]:
    """Load each seed strictly, replace its warehouse table and check it."""
    tables, results = {}, None
    for name, (schema, checks) in SEEDS.items():
        path = wh.seed_path(name)
        replace_table(load_seed(spark, getattr(seeds, name), schema), path)
        tables[name] = spark.read.schema(schema).parquet(path)
        res = with_table_name(run_checks(tables[name], checks()), name)
        results = res if results is None else results.unionByName(res)
    lookups = Lookups(tables["payment_types"], tables["rate_codes"], tables["taxi_zones"])
    return lookups, results


def refresh_from_files(
    spark: SparkSession,
    sources_uri: str,
    seeds: SeedFiles,
    warehouse_root: str,
    start: Moment,
    end: Moment,
    *,
    taxi_types=DEFAULT_TAXI_TYPES,
    run_time: Moment | None = None,
    stop_on_check_failure: bool = True,
    full_refresh: bool = False,
) -> RefreshResult:
    """Run the whole window refresh; returns every check result and where it
    stopped, and appends the results with the run time to the warehouse's
    check_results table.  When no source file is read the raw table is left
    alone and the run stops before staging.

    A full refresh discards whatever the tables held: it builds all of them anew from the
    files and puts them in use together at the end."""
    if full_refresh:
        wh, in_use = new_generation(warehouse_root)
    else:
        wh = current_warehouse(spark, warehouse_root)
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    result = _refresh(spark, sources_uri, seeds, wh, start, end, taxi_types, run_time, stop_on_check_failure, full_refresh)
    log = result.check_table(spark).select(ts_literal(run_time).alias("run_at"), "*")
    append_table(log, wh.check_results_path)
    if full_refresh and not result.stopped_after:
        storage.touch(spark, in_use)
    return result


def _refresh(spark, sources_uri, seeds, wh, start, end, taxi_types, run_time, stop_on_check_failure, full_refresh):
    result = RefreshResult()
    lookups, seed_checks = load_checked_seeds(spark, seeds, wh)
    result.checks.append(seed_checks)
    if stop_on_check_failure and has_failures(seed_checks):
        result.stopped_after = "seeds"
        return result
    scan = scan_monthly_files(spark, sources_uri, taxi_types, start, end)
    return refresh_from_scan(
        spark, scan, lookups, wh, start, end, run_time,
        stop_on_check_failure=stop_on_check_failure, full_refresh=full_refresh, result=result,
    )


def refresh_from_scan(
    spark: SparkSession,
    scan: MonthlyScan,
    lookups: Lookups,
    wh: TripWarehouse,
    start: Moment,
    end: Moment,
    run_time: Moment,
    *,
    stop_on_check_failure: bool = True,
    full_refresh: bool = False,
    result: RefreshResult | None = None,
) -> RefreshResult:
    """Replace the raw table by the scanned files and refresh the months they cover.

    A month of which some file is empty or unreadable keeps its stored trips and reports: the
    raw rows of its other files would replace them by less.  Missing files hold nothing back,
    since not every type has a file for every month.  A full refresh has nothing to keep.
    """
    result = result or RefreshResult()
    result.skipped_files = scan.skipped_files
    if not ingest_trips(spark, scan, wh.raw_path, run_time).written:
        result.stopped_after = "raw"
        return result
    if full_refresh:
        built = rebuild_all(read_raw(spark, wh), lookups, wh, start, end)
        result.checks += built.checks
        if stop_on_check_failure and any(map(has_failures, built.checks)):
            result.stopped_after = "checks"
        return result
    before = list(result.checks)
    for s, e in unharmed_windows(start, end, scan.harmed_months):
        # Each refresh checks whole tables, so the last one's results hold for all.
        result.checks = list(before)
        refresh_downstream(
            read_raw(spark, wh), lookups, wh, s, e, stop_on_check_failure=stop_on_check_failure, result=result
        )
        if result.stopped_after:
            break
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox.plans.refresh", description=__doc__.splitlines()[0])
    parser.add_argument("--sources", required=True, help="folder of {type}_tripdata_{YYYY}-{MM}.parquet files")
    parser.add_argument("--seeds", required=True, help="folder of payment_types, rate_codes, taxi_zones seeds")
    parser.add_argument("--seed-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--warehouse", required=True, help="root folder of the raw, staged and report tables")
    parser.add_argument("--start", required=True, help="window start, e.g. 2024-03-01")
    parser.add_argument("--end", required=True, help="window end (exclusive), e.g. 2024-04-01")
    parser.add_argument("--types", default=",".join(DEFAULT_TAXI_TYPES), help="comma-separated taxi types")
    parser.add_argument("--keep-going", action="store_true", help="do not stop on a failed check")
    parser.add_argument("--full-refresh", action="store_true", help="discard all tables and build them from the files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("farebox-refresh").getOrCreate()
    result = refresh_from_files(
        spark, args.sources, SeedFiles.in_folder(args.seeds, args.seed_format), args.warehouse,
        args.start, args.end, taxi_types=[t for t in args.types.split(",") if t],
        run_time=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        stop_on_check_failure=not args.keep_going, full_refresh=args.full_refresh,
    )
    result.check_table(spark).show(100, truncate=False)
    for path, status in result.skipped_files:
        print(f"{status}: {path}", file=sys.stderr)
    if result.stopped_after:
        print(f"stopped after {result.stopped_after}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
