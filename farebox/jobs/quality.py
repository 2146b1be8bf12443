"""Data-quality jobs: generic checks, the declared suites, seed loads, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.jobs import common
from farebox.operators import players as player_ops
from farebox.operators import reports as rpt
from farebox.quality import suites
from farebox.quality.checks import (
    Check,
    accepted_values,
    non_negative,
    not_null,
    positive,
    run_checks,
    unique,
    with_table_name,
)
from farebox.schema import PAYMENT_SCHEMA, RATE_CODE_SCHEMA, STAGED_DECLARED_KEY, ZONE_SCHEMA
from farebox.sinks.tables import replace_table
from farebox.sources import seeds
from farebox.sources.tables import read_player_profiles, read_table

# Raw numeric columns that must not be negative (and are checked for > 0).
MONEY_AND_COUNT_COLUMNS = [
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount",
]


def not_null_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw trip column (NaN is not NULL)."""
    raw = common.raw(spark, data_dir)
    return run_checks(raw, [not_null(c) for c in raw.columns])


def unique_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated non-NULL values in chosen columns of two tables."""
    targets = {
        "player_profiles": (read_player_profiles(spark, data_dir), ["player_id", "username"]),
        "taxi_zones": (read_table(spark, data_dir, "taxi_zones"), ["location_id", "zone"]),
    }
    out = None
    for table, (df, columns) in targets.items():
        res = run_checks(df, [unique(c) for c in columns]).withColumn(
            "column_name", F.concat(F.lit(f"{table}."), F.col("column_name"))
        )
        out = res if out is None else out.unionByName(res)
    return out


def positive_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and non-negative checks on the raw money and count columns."""
    checks: list[Check] = []
    for c in MONEY_AND_COUNT_COLUMNS:
        checks += [positive(c), non_negative(c)]
    return run_checks(common.raw(spark, data_dir), checks)


def accepted_values_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi types and payment codes outside their allowed lists."""
    return run_checks(
        common.raw(spark, data_dir),
        [accepted_values("taxi_type", ["yellow", "green"]), accepted_values("payment_type", list(range(7)))],
    )


def scalar_checks(df: DataFrame, checks: dict[str, tuple]) -> DataFrame:
    """Custom checks: each is ``name -> (scalar aggregate, expected)``, all
    evaluated in one aggregation."""
    names = list(checks)
    values = df.agg(*[checks[n][0].cast("long").alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("actual"),
                 F.lit(checks[n][1]).cast("long").alias("expected"))
        for i, n in enumerate(names)
    ])
    return values.select(F.inline(rows)).withColumn(
        "passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False))
    )


def custom_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three scalar checks over the raw trips, each expected to be 1."""
    def one_if(cond):
        return F.when(cond, 1).otherwise(0)

    return scalar_checks(
        common.raw(spark, data_dir),
        {
            "has_rows": (one_if(F.count(F.lit(1)) > 0), 1),
            "no_reversed_trips": (
                one_if(F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")) == 0), 1),
            "fares_bounded": (one_if(F.count_if(F.col("fare_amount") > 500) == 0), 1),
        },
    )


def seed_check_results(spark: SparkSession, data_dir: str, prefixed: bool) -> DataFrame:
    lk = common.lookups(spark, data_dir)
    parts = [
        ("payment_types", lk.payments, suites.payment_type_checks()),
        ("rate_codes", lk.rate_codes, suites.rate_code_checks()),
        ("taxi_zones", lk.zones, suites.taxi_zone_checks()),
    ]
    out = None
    for table, df, checks in parts:
        res = run_checks(df, checks, name_prefix=f"{table}." if prefixed else "")
        res = res if prefixed else with_table_name(res, table)
        out = res if out is None else out.unionByName(res)
    return out


def seed_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve checks the three code lookups declare."""
    return seed_check_results(spark, data_dir, prefixed=True)


def staging_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen checks the staged trips declare."""
    return run_checks(common.staged(spark, data_dir), suites.staging_checks())


def trips_report_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine checks the daily trips report declares, with the reasonable-fare rule."""
    return run_checks(rpt.trips_report(common.staged(spark, data_dir)), suites.trips_report_checks())


def borough_report_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three checks the borough report declares."""
    return run_checks(rpt.borough_report(common.staged(spark, data_dir)), suites.borough_report_checks())


def rate_code_report_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three checks the rate code report declares."""
    return run_checks(rpt.rate_code_report(common.staged(spark, data_dir)), suites.rate_code_report_checks())


def check_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 47 declared checks, one row per check, with the table each covers.

    Staged trips are written once to the workspace and every report and check
    reads that copy, so the dedup shuffle runs once for the whole suite.
    """
    root = storage.new_workspace(spark, "check-suite")
    staged_path = f"{root}/staged_trips"
    replace_table(common.staged(spark, data_dir), staged_path)
    staged = spark.read.parquet(staged_path)
    players = read_player_profiles(spark, data_dir)
    parts = [
        seed_check_results(spark, data_dir, prefixed=False),
        with_table_name(run_checks(staged, suites.staging_checks()), "staged"),
        with_table_name(run_checks(rpt.trips_report(staged), suites.trips_report_checks()), "trips_report"),
        with_table_name(run_checks(rpt.borough_report(staged), suites.borough_report_checks()), "borough_report"),
        with_table_name(
            run_checks(rpt.rate_code_report(staged), suites.rate_code_report_checks()), "rate_code_report"),
        with_table_name(run_checks(player_ops.player_stats(players), suites.player_stats_checks()), "player_stats"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared staged-trip keys held by more than one staged row."""
    staged = common.staged(spark, data_dir)
    return (
        staged.groupBy(*STAGED_DECLARED_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def _load_seed_job(spark, data_dir, loader, schema, checks, name) -> DataFrame:
    """Load a lookup strictly, replace its table, check it and read it back."""
    root = storage.new_workspace(spark, f"seed-{name}")
    path = f"{root}/{name}"
    replace_table(loader(spark, data_dir), path)
    table = spark.read.schema(schema).parquet(path)
    run_checks(table, checks).collect()
    return table


def load_payment_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, store and check the payment code lookup."""
    return _load_seed_job(spark, data_dir, seeds.load_payment_types, PAYMENT_SCHEMA,
                          suites.payment_type_checks(), "payment_types")


def load_rate_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, store and check the rate code lookup."""
    return _load_seed_job(spark, data_dir, seeds.load_rate_codes, RATE_CODE_SCHEMA,
                          suites.rate_code_checks(), "rate_codes")


def load_taxi_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, store and check the taxi zone lookup."""
    return _load_seed_job(spark, data_dir, seeds.load_taxi_zones, ZONE_SCHEMA,
                          suites.taxi_zone_checks(), "taxi_zones")
