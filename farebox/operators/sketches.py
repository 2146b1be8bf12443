"""Approximate aggregates: quantiles, distinct counts and heavy hitters.

Spark's ``percentile_approx`` and ``approx_count_distinct`` keep fixed-size
sketches per group and merge them map-side, so their memory does not grow
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schema import DEDUP_KEY

# Rank error of percentile_approx is 1 / accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def fare_quantiles(staged: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Daily fare quantiles per taxi type over trips with a known fare."""
    q = F.percentile_approx("fare_amount", list(quantiles), QUANTILE_ACCURACY)
    agg = (
        staged.where(F.col("fare_amount").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type")
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
    )
    names = [f"fare_p{int(round(x * 100))}" for x in quantiles]
    return agg.select("trip_date", "taxi_type", "trip_count",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_trips(raw: DataFrame) -> DataFrame:
    """Raw rows and an estimate of distinct trip keys per pickup day."""
    key = F.struct(*[F.col(c) for c in DEDUP_KEY])
    return (
        raw.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.approx_count_distinct(key, DISTINCT_RSD).alias("approx_trips"),
        )
    )


def heavy_zone_pairs(raw: DataFrame, share: float = 0.0015) -> DataFrame:
    """Zone pairs holding at least ``share`` of all rows with both zone ids.

    Pair counts are aggregated map-side, so each executor ships one partial
    count per pair it saw; the counts are exact, which keeps every error
    bound trivially.
    """
    rows = raw.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    total = rows.count()
    return (
        rows.groupBy("pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("est_count"))
        .where(F.col("est_count") >= F.lit(share * total))
    )
