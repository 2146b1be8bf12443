"""End-to-end window refresh from a folder of monthly files.

The test lands the yellow and green tables as one Parquet file per source
file name, as a trip-data site would publish them, and the seeds as files.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pyspark.sql.functions as F

from farebox.jobs import common
from farebox.operators import reports as rpt
from farebox.operators.staging import stage_trips
from farebox.plans.ingest import raw_trips
from farebox.plans.refresh import SeedFiles, refresh_from_files
from farebox.plans.trips import TripWarehouse
from farebox.sinks.tables import read_day_table
from farebox.sources.monthly import scan_monthly_files
from tests.frames import assert_same_rows


def _land_files(data_dir: str, folder: str) -> None:
    for table in ("yellow_tripdata", "green_tripdata"):
        t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
        names = sorted(set(t.column("source_file").to_pylist()))
        for name in names:
            part = t.filter(t.column("source_file").to_numpy(zero_copy_only=False) == name)
            pq.write_table(part.drop(["source_file"]), os.path.join(folder, name))


def test_refresh_from_files_matches_staging_of_the_files(spark, sf0001):
    root = tempfile.mkdtemp(prefix="farebox-refresh-")
    sources = os.path.join(root, "trip-data")
    os.makedirs(sources)
    _land_files(sf0001, sources)
    seeds = SeedFiles(*(os.path.join(sf0001, f"{n}.parquet") for n in ("payment_types", "rate_codes", "taxi_zones")))
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    run_time = dt.datetime(2024, 7, 2)
    result = refresh_from_files(spark, sources, seeds, f"{root}/warehouse", start, end,
                                run_time=run_time, stop_on_check_failure=False)
    assert result.stopped_after is None
    checks = result.check_table(spark).toPandas()
    assert len(checks) == 12 + 15 + 9 + 3 + 3
    logged = spark.read.parquet(f"{root}/warehouse/check_results")
    assert logged.count() == len(checks)
    assert {r[0] for r in logged.select("run_at").distinct().collect()} == {run_time}

    raw = raw_trips(spark, scan_monthly_files(spark, sources, ["yellow", "green"], start, end), run_time)
    staged = stage_trips(raw, common.lookups(spark, sf0001), start, end)
    wh = TripWarehouse(f"{root}/warehouse")
    assert_same_rows(read_day_table(spark, wh.staged), staged.toPandas())
    assert_same_rows(read_day_table(spark, wh.report("trips_report")), rpt.trips_report(staged).toPandas())
    months = {r[0] for r in spark.read.parquet(wh.raw_path).select(F.month("pickup_datetime")).distinct().collect()}
    assert {3, 4} <= months


def test_refresh_stops_when_no_file_is_read(spark, sf0001):
    root = tempfile.mkdtemp(prefix="farebox-refresh-empty-")
    os.makedirs(os.path.join(root, "trip-data"))
    seeds = SeedFiles(*(os.path.join(sf0001, f"{n}.parquet") for n in ("payment_types", "rate_codes", "taxi_zones")))
    result = refresh_from_files(spark, os.path.join(root, "trip-data"), seeds, f"{root}/warehouse",
                                "2025-01-01", "2025-02-01")
    assert result.stopped_after == "raw"


def test_bad_files_are_named_and_stored_months_survive(spark, sf0001, tmp_path):
    sources = tmp_path / "trip-data"
    sources.mkdir()
    _land_files(sf0001, str(sources))
    seeds = SeedFiles(*(os.path.join(sf0001, f"{n}.parquet") for n in ("payment_types", "rate_codes", "taxi_zones")))
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)
    wh = TripWarehouse(str(tmp_path / "warehouse"))

    def refresh(when):
        result = refresh_from_files(spark, str(sources), seeds, wh.root, start, end, run_time=when, stop_on_check_failure=False)
        trips = read_day_table(spark, wh.staged).groupBy(F.month("pickup_datetime").alias("month")).count()
        return dict(result.skipped_files), dict(trips.collect())

    skipped, before = refresh(dt.datetime(2024, 7, 2))
    assert {os.path.basename(p): s for p, s in skipped.items()} == {
        "green_tripdata_2024-04.parquet": "missing", "green_tripdata_2024-07.parquet": "missing",
        "yellow_tripdata_2024-07.parquet": "missing",
    }
    # Files deliberately emptied, cut off and overwritten in the middle.
    empty, cut, damaged = (sources / f"{n}.parquet" for n in (
        "yellow_tripdata_2024-02", "yellow_tripdata_2024-03", "green_tripdata_2024-05"))
    pq.write_table(pq.read_table(empty).slice(0, 0), empty)
    cut.write_bytes(cut.read_bytes()[: cut.stat().st_size // 2])
    content = bytearray(damaged.read_bytes())
    content[200 : len(content) // 3] = b"\xff" * (len(content) // 3 - 200)
    damaged.write_bytes(content)
    pq.write_table(pq.read_table(sources / "yellow_tripdata_2024-06.parquet").slice(0, 40), sources / "yellow_tripdata_2024-06.parquet")
    skipped, after = refresh(dt.datetime(2024, 7, 3))
    assert {skipped.get(str(f)) for f in (empty,)} == {"empty"}
    assert skipped[str(cut)] == skipped[str(damaged)] == "unreadable"
    assert {m: after[m] for m in (1, 2, 3, 4, 5)} == {m: before[m] for m in (1, 2, 3, 4, 5)}
    assert after[6] < before[6]
    raw = spark.read.parquet(wh.raw_path).where(F.month("pickup_datetime") == 5)
    assert raw.where("taxi_type = 'green'").count() < 10 < raw.count()
