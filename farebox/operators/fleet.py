"""Fleet use: trips under way at once, and waits between a dropoff and the next pickup.

Both follow events through time.  Events of one instant become one row before any shuffle,
running totals and searches stay within one day, and a small table with one row per day
carries over what the days before or after decide.  So no task has to hold a busy group's
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def peak_usage(trips: DataFrame) -> DataFrame:
    """Most trips under way at one instant of each day and taxi type, and the earliest such instant.

    A trip is under way from its pickup up to, not including, its dropoff.  Days on which no
    trip is under way have no row; days that only see trips carried over do.
    """
    def midnight(column: str):
        return F.to_date(column).cast("timestamp_ntz")

    # Each day with an event also gets its midnight, where carried-over trips count.
    changes = F.array(
        F.struct(F.col("pickup_datetime").alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("instant"), F.lit(-1).alias("change")),
        F.struct(midnight("pickup_datetime").alias("instant"), F.lit(0).alias("change")),
        F.struct(midnight("dropoff_datetime").alias("instant"), F.lit(0).alias("change")),
    )
    instants = (
        trips.where("dropoff_datetime > pickup_datetime")
        .select("taxi_type", F.inline(changes))
        .groupBy("taxi_type", F.to_date("instant").alias("day"), "instant")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("taxi_type", "day").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        instants.withColumn("running", F.sum("change").over(so_far))
        .groupBy("taxi_type", "day")
        .agg(F.min(F.struct((-F.col("running")).alias("below"), "instant")).alias("top"), F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("taxi_type").orderBy("day")
    closing = F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    # Days without events keep the trips of the day before all day long.
    last = F.when(F.col("closing") > 0, F.date_sub("next_day", 1))
    return (
        days.withColumn("closing", closing)
        .withColumn("next_day", F.lead("day").over(by_day))
        .withColumn("service_date", F.explode(F.sequence("day", F.coalesce(last, "day"))))
        .withColumn("has_events", F.col("service_date") == F.col("day"))
        .select(
            "service_date",
            "taxi_type",
            F.when(F.col("has_events"), F.col("closing") - F.col("change") - F.col("top.below"))
            .otherwise(F.col("closing")).alias("peak_trips"),
            F.when(F.col("has_events"), F.col("top.instant"))
            .otherwise(F.col("service_date").cast("timestamp_ntz")).alias("peak_start"),
        )
        .where("peak_trips > 0")
    )


def next_pickup_waits(trips: DataFrame) -> DataFrame:
    """Median wait from a dropoff to the next later pickup of the taxi type in that zone.

    One row per dropoff zone, taxi type and hour of the dropoff.  Dropoffs that no pickup
    follows are counted apart; trips without a dropoff zone are left out.
    """
    events = F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_datetime").alias("instant"), F.lit(0).alias("dropoff")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_datetime").alias("instant"), F.lit(1).alias("dropoff")),
    )
    place = ["taxi_type", "location_id"]
    instants = (
        trips.select("taxi_type", F.inline(events))
        .where("location_id is not null")
        .groupBy(*place, F.to_date("instant").alias("day"), "instant")
        .agg(F.sum("dropoff").alias("dropoffs"), F.max(F.when(F.col("dropoff") == 0, F.col("instant"))).alias("pickup"))
        .checkpoint()
    )
    # Read backwards, the last pickup met is the next one in time.
    later = Window.partitionBy(*place, "day").orderBy(F.desc("instant")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*place).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    first_of_days = instants.groupBy(*place, "day").agg(F.min("pickup").alias("first_pickup")).select(
        *place, "day", F.last("first_pickup", ignorenulls=True).over(later_days).alias("later_pickup")
    )
    following = (
        instants.withColumn("same_day", F.last("pickup", ignorenulls=True).over(later))
        .where("dropoffs > 0")
        .join(first_of_days, [*place, "day"])
        .withColumn("next_pickup", F.coalesce("same_day", "later_pickup"))
    )
    # Equal waits add up before the shuffle, so a busy zone sends each wait once.
    wait = F.timestamp_diff("MICROSECOND", F.col("instant"), F.col("next_pickup"))
    return (
        following.groupBy("location_id", "taxi_type", F.hour("instant").alias("dropoff_hour"), wait.alias("wait"))
        .agg(F.sum("dropoffs").alias("dropoffs"))
        .groupBy("location_id", "taxi_type", "dropoff_hour")
        .agg(
            F.sum("dropoffs").alias("dropoff_count"),
            F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("dropoffs"))), F.lit(0)).alias("no_pickup_count"),
            (F.percentile("wait", 0.5, F.col("dropoffs")) / MICROS_PER_MINUTE).alias("median_wait_minutes"),
        )
    )
