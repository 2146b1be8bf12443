"""Edge cases on small hand-built rows: one valid trip, changed only as each
case says."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.coerce import to_double, to_long, to_utc_timestamp_ntz
from farebox.functions.datetimes import duration_minutes, month_manifest, months_between_inclusive
from farebox.functions.money import exact_mean, exact_sum
from farebox.operators.enrich import Lookups
from farebox.operators.reports import borough_report, rate_code_report, trips_report
from farebox.operators.staging import stage_trips
from farebox.plans.ingest import raw_trips
from farebox.quality.checks import run_checks
from farebox.quality.suites import player_stats_checks, staging_checks, trips_report_checks
from farebox.schema import PAYMENT_SCHEMA, RATE_CODE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, ZONE_SCHEMA
from farebox.sources.monthly import scan_monthly_files
from farebox.sources.seeds import SeedLoadError, load_seed

START, END = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
PICKUP = dt.datetime(2024, 1, 10, 9, 0, 0)


def trip(**changes):
    row = dict(
        pickup_datetime=PICKUP, dropoff_datetime=PICKUP + dt.timedelta(minutes=10), taxi_type="yellow",
        passenger_count=1, trip_distance=2.0, payment_type=1, fare_amount=10.0, tip_amount=2.0,
        tolls_amount=0.0, total_amount=12.0, pu_location_id=1, do_location_id=2, rate_code_id=1,
        congestion_surcharge=2.5, vendor_id=1, extracted_at=dt.datetime(2024, 1, 11, 3, 15),
    )
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups(
        payments=spark.createDataFrame(
            [(0, "flex"), (1, "card"), (2, "cash"), (3, "no_charge"), (4, "dispute"), (5, "unknown"),
             (6, "voided_trip")], PAYMENT_SCHEMA),
        rate_codes=spark.createDataFrame(
            [(1, "standard"), (2, "airport_flat"), (99, "unknown")], RATE_CODE_SCHEMA),
        zones=spark.createDataFrame(
            [(1, "Airport", "Airfield", "Airports"), (2, "Borough B", "Zone 2", "Boro Zone"),
             (264, "Unknown", "Unassigned", "N/A"), (265, "N/A", "Outside Area", "N/A")], ZONE_SCHEMA),
    )


def staged_of(spark, lookups, rows, start=START, end=END):
    return stage_trips(spark.createDataFrame(rows, RAW_SCHEMA), lookups, start, end)


# Months of a run ---------------------------------------------------------------

def test_month_manifest_includes_both_end_months():
    assert months_between_inclusive("2022-01-01", "2022-02-01") == [(2022, 1), (2022, 2)]
    assert months_between_inclusive("2022-12-15", "2023-01-02") == [(2022, 12), (2023, 1)]
    assert months_between_inclusive("2024-05-01", "2024-02-01") == []
    assert month_manifest(["green"], "2024-03-01", "2024-03-31") == [("green", "green_tripdata_2024-03.parquet")]


# Coercion ----------------------------------------------------------------------

def test_code_and_amount_coercion(spark):
    df = spark.createDataFrame([("1.0",), ("x",), ("NaN",), ("1.5",), (None,), (" 99 ",)], "s string")
    got = [r[0] for r in df.select(to_long("s", T.StringType())).collect()]
    assert got == [1, None, None, None, None, 99]
    d = spark.createDataFrame([(1.0,), (float("nan"),), (1.5,), (-2.0,), (None,)], "x double")
    assert [r[0] for r in d.select(to_long("x", T.DoubleType())).collect()] == [1, None, None, -2, None]
    assert [r[0] for r in d.select(to_double("x", T.DoubleType())).collect()] == [1.0, None, 1.5, -2.0, None]


def test_timestamp_text_parsing(spark):
    values = ["2024-01-01T00:00:00-05:00", "2024-01-01 07:30:00", " 2024-01-01T07:30:00 ", "", "not recorded",
              "0000-00-00 00:00:00", "2024-02-30 10:00:00", None, "2024-01-01 00:00:00Z"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(to_utc_timestamp_ntz("s", T.StringType())).collect()]
    assert got == [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 7, 30), dt.datetime(2024, 1, 1, 7, 30),
                   None, None, None, None, None, dt.datetime(2024, 1, 1)]


def test_offset_conversion_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00-05:00",)], "s string")
    got = df.select(to_utc_timestamp_ntz("s", T.StringType())).first()[0]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(to_utc_timestamp_ntz("s", T.StringType())).first()[0] == got
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 1, 1, 5)


# Money and durations -------------------------------------------------------------

def _decimal_mean(values):
    vals = [Decimal(str(v)) for v in values if v is not None]
    if not vals:
        return None
    mean = sum(vals) / Decimal(len(vals))
    return float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 1.00), (1, 1.01), (2, -1.00), (2, -1.01), (3, None)], "g int, x double")
    got = {r.g: (r.m, r.s) for r in df.groupBy("g").agg(exact_mean("x").alias("m"), exact_sum("x").alias("s")).collect()}
    assert got == {1: (1.01, 2.01), 2: (-1.01, -2.01), 3: (None, None)}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-100000, 100000).map(lambda c: c / 100)), min_size=1, max_size=40))
def test_exact_mean_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    got = df.agg(exact_mean("x")).first()[0]
    assert got == _decimal_mean(values)


def test_large_and_long_values_stay_in_sums_and_means(spark):
    groups = {
        1: [1e17, 1.0], 2: [1e17, -1e17, 0.01], 3: [2.004, 2.004, 2.007], 4: [0.30000000000004, 0.005], 5: [1e300, 1.0],
        6: [float("nan"), float("inf"), 3.5],
    }
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g int, x double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).collect()}
    assert got == {
        1: (1e17, 5e16), 2: (0.01, 0.0), 3: (6.015, 2.01), 4: (0.30500000000004, 0.15), 5: (1e300, 5e299), 6: (3.5, 3.5)
    }


def test_duration_truncates_whole_seconds(spark):
    p = dt.datetime(2024, 1, 1, 12)
    rows = [(p, p + dt.timedelta(seconds=61)), (p, p + dt.timedelta(seconds=1.2)), (p, p),
            (p, p - dt.timedelta(seconds=90)), (None, p)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert got == [1.02, 0.02, 0.0, -1.5, None]


# Staging rules ------------------------------------------------------------------

def test_window_bounds_and_validity(spark, lookups):
    rows = [
        trip(pickup_datetime=START, dropoff_datetime=START + dt.timedelta(minutes=5)),
        trip(pickup_datetime=END, dropoff_datetime=END + dt.timedelta(minutes=5)),
        trip(fare_amount=0.0, pu_location_id=3),
        trip(trip_distance=0.0, pu_location_id=4),
        trip(total_amount=0.0, pu_location_id=5),
        trip(fare_amount=-1.0, pu_location_id=6),
        trip(fare_amount=None, pu_location_id=7),
        trip(dropoff_datetime=PICKUP, pu_location_id=9),
        trip(dropoff_datetime=PICKUP - dt.timedelta(seconds=1), pu_location_id=10),
        trip(dropoff_datetime=None, pu_location_id=11),
        trip(tip_amount=None, pu_location_id=12),
        trip(tip_amount=-0.5, pu_location_id=13),
        trip(tolls_amount=-3.0, passenger_count=-1, pu_location_id=None),
    ]
    got = staged_of(spark, lookups, rows).toPandas()
    kept = set(got["pu_location_id"].dropna().astype(int)) | ({None} if got["pu_location_id"].isna().any() else set())
    assert kept == {1, 3, 4, 5, 9, 12, None}
    assert got.loc[got["pu_location_id"] == 9, "trip_duration_minutes"].tolist() == [0.0]


def test_dedup_rules(spark, lookups):
    later = dt.datetime(2024, 1, 12, 3, 15)
    rows = [
        trip(tip_amount=1.0), trip(tip_amount=3.0, total_amount=13.0, extracted_at=later),
        trip(pu_location_id=20, tip_amount=1.0), trip(pu_location_id=20, tip_amount=-1.0, extracted_at=later),
        trip(pu_location_id=30, taxi_type="yellow"), trip(pu_location_id=30, taxi_type="green"),
        trip(pu_location_id=40), trip(pu_location_id=40, dropoff_datetime=PICKUP + dt.timedelta(minutes=11)),
        trip(pu_location_id=50, tip_amount=2.0), trip(pu_location_id=50, tip_amount=1.0),
    ]
    base = spark.createDataFrame(rows, RAW_SCHEMA)
    for parts in (1, 3, 7):
        got = stage_trips(base.repartition(parts), lookups, START, END).toPandas()
        by_zone = got.groupby("pu_location_id")
        assert by_zone.size().to_dict() == {1: 1, 20: 1, 30: 1, 40: 2, 50: 1}
        assert got.loc[got.pu_location_id == 1, "tip_amount"].tolist() == [3.0]
        assert got.loc[got.pu_location_id == 20, "tip_amount"].tolist() == [1.0]
        assert got.loc[got.pu_location_id == 30, "taxi_type"].tolist() == ["green"]
        assert got.loc[got.pu_location_id == 50, "tip_amount"].tolist() == [1.0]


def test_report_labels_for_unmatched_lookups(spark, lookups):
    rows = [trip(pu_location_id=z, fare_amount=10.0 + i) for i, z in enumerate([264, 999, 265])]
    rows += [trip(rate_code_id=r, fare_amount=20.0 + i) for i, r in enumerate([99, 7, None])]
    rows += [trip(payment_type=p, fare_amount=30.0 + i) for i, p in enumerate([5, 7, None])]
    staged = staged_of(spark, lookups, rows)
    boroughs = borough_report(staged).groupBy("pickup_borough").agg(F.sum("trip_count").alias("n"))
    got = {r.pickup_borough: r.n for r in boroughs.collect()}
    assert got["Unknown"] == 2 and got["N/A"] == 1
    rates = {r.rate_code_name: r.n for r in rate_code_report(staged).groupBy("rate_code_name")
             .agg(F.sum("trip_count").alias("n")).collect()}
    assert rates["unknown"] == 3
    pays = {r.payment_type_name: r.n for r in trips_report(staged).groupBy("payment_type_name")
            .agg(F.sum("trip_count").alias("n")).collect()}
    assert pays["unknown"] == 1 and pays[None] == 2


def test_all_null_tips_give_null_sum_and_mean(spark, lookups):
    staged = staged_of(spark, lookups, [trip(tip_amount=None), trip(tip_amount=None, pu_location_id=2)])
    r = trips_report(staged).first()
    assert r.total_tip is None and r.avg_tip is None and r.trip_count == 2


# Checks -------------------------------------------------------------------------

def _violations(results):
    return {(r.check_name, r.column_name): r.violations for r in results.collect()}


def test_staging_checks_flag_what_staging_lets_through(spark, lookups):
    rows = [trip(), trip(tolls_amount=-1.0, pu_location_id=2), trip(passenger_count=-2, pu_location_id=3),
            trip(pu_location_id=None), trip(taxi_type="fhv", pu_location_id=4)]
    v = _violations(run_checks(staged_of(spark, lookups, rows), staging_checks()))
    assert v[("non_negative", "tolls_amount")] == 1
    assert v[("non_negative", "passenger_count")] == 1
    assert v[("not_null", "pu_location_id")] == 1
    assert v[("accepted_values", "taxi_type")] == 1
    assert v[("row_count_greater_than_zero", None)] == 0
    assert v[("dropoff_after_pickup", None)] == 0
    empty = staged_of(spark, lookups, [])
    assert _violations(run_checks(empty, staging_checks()))[("row_count_greater_than_zero", None)] == 1


def test_reasonable_average_fare_rule(spark, lookups):
    def group(n, payment, zone):
        return [trip(payment_type=payment, fare_amount=501.0, total_amount=503.0, pu_location_id=zone,
                     pickup_datetime=PICKUP + dt.timedelta(minutes=i)) for i in range(n)]

    cases = {(11, 2): 1, (10, 2): 0, (11, 4): 0, (11, None): 0}
    for (n, payment), expected in cases.items():
        report = trips_report(staged_of(spark, lookups, group(n, payment, 1)))
        assert _violations(run_checks(report, trips_report_checks()))[("avg_fare_reasonable", None)] == expected


def test_player_stats_need_more_than_one_row(spark):
    one = spark.createDataFrame([("Ana", 3)], "name string, player_count bigint")
    assert _violations(run_checks(one, player_stats_checks()))[("more_than_one_row", None)] == 1
    two = spark.createDataFrame([("Ana", 3), (None, 2)], "name string, player_count bigint")
    v = _violations(run_checks(two, player_stats_checks()))
    assert v[("more_than_one_row", None)] == 0 and v[("not_null", "name")] == 1 and v[("unique", "name")] == 0


# Ingestion from monthly files -----------------------------------------------------

def write(pdf, path):
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")


def test_scan_monthly_files_with_drift_and_bad_files(spark):
    base = tempfile.mkdtemp(prefix="farebox-landed-")
    t = pd.Timestamp("2024-01-05 10:00:00")
    yellow = pd.DataFrame({
        "VendorID": [1], "tpep_pickup_datetime": [t], "tpep_dropoff_datetime": [t + pd.Timedelta(minutes=9)],
        "passenger_count": [1.0], "trip_distance": [1.5], "RatecodeID": [99.0], "PULocationID": [1],
        "DOLocationID": [2], "payment_type": [1], "fare_amount": [9.0], "tip_amount": [float("nan")],
        "tolls_amount": [0.0], "total_amount": [9.0], "congestion_surcharge": [2.5],
    })
    write(yellow, os.path.join(base, "yellow_tripdata_2024-01.parquet"))
    # February of yellow stores codes as integers and pads one name.
    feb = yellow.rename(columns={"fare_amount": " fare_amount "}).assign(
        passenger_count=[2], RatecodeID=[1], tpep_pickup_datetime=[t + pd.DateOffset(months=1)],
        tpep_dropoff_datetime=[t + pd.DateOffset(months=1) + pd.Timedelta(minutes=3)], extra_column=["x"])
    write(feb, os.path.join(base, "yellow_tripdata_2024-02.parquet"))
    green = pd.DataFrame({
        "VendorID": [2], "lpep_pickup_datetime": [t], "lpep_dropoff_datetime": [t + pd.Timedelta(minutes=4)],
        "RatecodeID": [1], "PULocationID": [3], "DOLocationID": [4], "passenger_count": [1],
        "trip_distance": [float("nan")], "fare_amount": [5.0], "tip_amount": [0.0], "tolls_amount": [0.0],
        "total_amount": [5.0], "payment_type": [2],
    })
    write(green, os.path.join(base, "green_tripdata_2024-01.parquet"))
    # Made up for the test: a truncated, unreadable file.
    with open(os.path.join(base, "green_tripdata_2024-02.parquet"), "wb") as f:
        f.write(b"PAR1 not really parquet")
    scan = scan_monthly_files(spark, base, ["yellow", "green"], "2024-01-01", "2024-03-31")
    reasons = dict(scan.skipped_files)
    assert reasons[os.path.join(base, "green_tripdata_2024-02.parquet")] == "unreadable"
    assert reasons[os.path.join(base, "yellow_tripdata_2024-03.parquet")] == "missing"
    raw = raw_trips(spark, scan, dt.datetime(2024, 7, 2)).toPandas().sort_values("pickup_datetime")
    assert list(raw.columns) == RAW_COLUMNS and len(raw) == 3
    y2 = raw[(raw.taxi_type == "yellow") & (raw.passenger_count == 2)].iloc[0]
    assert y2.fare_amount == 9.0 and y2.rate_code_id == 1
    y1 = raw[(raw.taxi_type == "yellow") & (raw.passenger_count == 1)].iloc[0]
    assert y1.rate_code_id == 99 and pd.isna(y1.tip_amount)
    g = raw[raw.taxi_type == "green"].iloc[0]
    assert pd.isna(g.trip_distance) and pd.isna(g.congestion_surcharge)
    empty = scan_monthly_files(spark, base, ["yellow"], "2025-01-01", "2025-02-01")
    assert empty.empty and raw_trips(spark, empty, dt.datetime(2024, 7, 2)).schema == RAW_SCHEMA


# Seeds ---------------------------------------------------------------------------

def test_zone_seed_csv_keeps_literal_na_and_fails_fast(spark):
    folder = tempfile.mkdtemp(prefix="farebox-seed-")
    good = os.path.join(folder, "zones.csv")
    with open(good, "wb") as f:
        f.write(b"location_id,borough,zone,service_zone\r\n264,Unknown,Unassigned,N/A\r\n265,N/A,Outside,N/A\r\n")
    rows = load_seed(spark, good, ZONE_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(264, "Unknown", "Unassigned", "N/A"), (265, "N/A", "Outside", "N/A")]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as f:
        f.write("location_id,borough,zone,service_zone\nnot-a-number,X,Y,Z\n")
    with pytest.raises(Exception):
        load_seed(spark, bad, ZONE_SCHEMA).collect()
    text_ids = spark.createDataFrame([("1", "a"), ("x", "b")], "payment_type_id string, payment_type_name string")
    path = os.path.join(folder, "payments.parquet")
    text_ids.write.parquet(path)
    with pytest.raises(Exception):
        load_seed(spark, path, PAYMENT_SCHEMA).collect()
    assert SeedLoadError


def test_empty_replacement_removes_the_window_days(spark, lookups):
    from farebox.plans.trips import TripWarehouse
    from farebox.sinks.tables import read_day_table, replace_date_window, replace_time_window

    wh = TripWarehouse(tempfile.mkdtemp(prefix="farebox-empty-"))
    rows = [trip(pickup_datetime=PICKUP + dt.timedelta(days=i), dropoff_datetime=PICKUP + dt.timedelta(days=i, minutes=5))
            for i in range(4)]
    staged = staged_of(spark, lookups, rows)
    replace_time_window(staged, wh.staged, START, END)
    empty = spark.createDataFrame([], staged.schema)
    done = replace_time_window(empty, wh.staged, PICKUP + dt.timedelta(days=1), PICKUP + dt.timedelta(days=3))
    # Jan 13 keeps its 09:00 row (outside the window) and is rewritten;
    # Jan 11 and 12 have no rows left and are removed.
    assert done.written_days == [dt.date(2024, 1, 13)]
    assert done.removed_days == [dt.date(2024, 1, 11), dt.date(2024, 1, 12)]
    assert read_day_table(spark, wh.staged).count() == 2
    report = wh.report("trips_report")
    replace_date_window(trips_report(staged), report, START, END)
    done = replace_date_window(spark.createDataFrame([], trips_report(staged).schema), report,
                               dt.date(2024, 1, 10), dt.date(2024, 1, 12))
    assert done.removed_days == [dt.date(2024, 1, 10), dt.date(2024, 1, 11)]
    assert read_day_table(spark, report).count() == 2
