"""Refresh only the pickup days that new extraction runs changed.

A run mostly brings repeats and invalid rows besides the trips of a few days.  Days with
arrivals are staged again beside the table and compared with what is stored by a
fingerprint that doesn't depend on row order.  Only days that differ are published, and only
their reports are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.datetimes import Moment, ts_literal
from farebox.functions.money import exact_sum
from farebox.operators.clean import in_window, valid_trips
from farebox.operators.enrich import Lookups
from farebox.operators.staging import stage_trips
from farebox.plans.trips import REPORT_BUILDERS, TripWarehouse
from farebox.schema import STAGED_SCHEMA
from farebox.sinks.journal import complete_replacements, record, write_beside
from farebox.sinks.layout import days_of
from farebox.sinks.tables import carry_out, replace_days

CHANGE_SCHEMA = "trip_date date, old_trips long, new_trips long, old_revenue double, new_revenue double"


def fingerprints(staged: DataFrame, day: str, prefix: str) -> DataFrame:
    """Trips, revenue and a fingerprint of each day's rows as a multiset.

    The fingerprint is the sum of two hashes of every whole row: equal for the same
    rows in any order, and changed by a repeated row.
    """
    row = [F.col(name) for name in STAGED_SCHEMA.fieldNames()]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (0, 1)]
    return staged.groupBy(F.col(day).alias("trip_date")).agg(
        F.count("*").alias(f"{prefix}_trips"),
        exact_sum("total_amount").alias(f"{prefix}_revenue"),
        F.struct(*hashes).alias(f"{prefix}_rows"),
    )


def refresh_changed_days(
    raw: DataFrame, lookups: Lookups, wh: TripWarehouse, start: Moment, end: Moment, since: Moment
) -> DataFrame:
    """Brings staging and reports of ``[start, end)`` up to date with rows extracted from ``since`` on.

    Returns one row for each day whose staged rows changed.  Days are whole: ``start`` and ``end`` are
    midnights.
    """
    spark, table = raw.sparkSession, wh.staged
    complete_replacements(spark, table)
    pickup_day = F.to_date("pickup_datetime")
    arrived = valid_trips(in_window(raw.where(F.col("extracted_at") >= ts_literal(since)), "pickup_datetime", start, end))
    # As many rows as the window has days.
    days = sorted(r[0] for r in arrived.select(pickup_day).distinct().collect())
    if not days:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    fresh = stage_trips(raw.where(pickup_day.isin(days)), lookups, start, end)
    folder = write_beside(table.with_day(fresh), table)

    part = table.partition_column
    new = storage.read_parquet_or_empty(spark, f"{folder}/rows", table.stored_schema)
    old = storage.read_parquet_or_empty(spark, table.path, table.stored_schema).where(F.col(part).isin(days))
    moved = (
        fingerprints(old, part, "old")
        .join(fingerprints(new, part, "new"), "trip_date", "full")
        .where(~F.col("old_rows").eqNullSafe(F.col("new_rows")))
        .select(
            "trip_date",
            *(F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("old_trips", "new_trips")),
            *(F.coalesce(F.col(name), F.lit(0.0)).alias(name) for name in ("old_revenue", "new_revenue")),
        )
        .collect()
    )
    changed = sorted(r["trip_date"] for r in moved)
    if changed:
        carry_out(record(spark, table, folder, changed))
        for name, (build, _, _) in REPORT_BUILDERS.items():
            replace_days(build(days_of(spark, table, changed)), wh.report(name), changed)
    return spark.createDataFrame(moved, CHANGE_SCHEMA)
