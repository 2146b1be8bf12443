"""Forecast of daily pickups per zone.

Demand of a day is learned from what was known at an earlier origin: the zone's recent and
longer mean, and its mean on that weekday.  A linear model weighs them.  It is trained on past
origins whose following days are known, so the weights fit forecasts of the same length.
Only the count of trips per zone and day reads the trips; all later tables have at most one
row for each zone and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before an origin that are looked at, and those that count as recent; whole weeks.
HISTORY_DAYS = 84
RECENT_DAYS = 28
FEATURES = ["longer_mean", "recent_mean", "weekday_mean"]


def daily_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and day: ``location_id, trip_date, trips``."""
    return (
        trips.where("pu_location_id is not null")
        .groupBy(F.col("pu_location_id").alias("location_id"), F.to_date("pickup_datetime").alias("trip_date"))
        .agg(F.count("*").alias("trips"))
    )


def zone_days(zones: DataFrame, first: dt.date, days: int) -> DataFrame:
    """Every zone on each of ``days`` days."""
    span = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))
    return zones.select("location_id", F.explode(span).alias("trip_date"))


def known_before(demand: DataFrame, zones: DataFrame, origin: dt.date, days: int) -> DataFrame:
    """What the demand before ``origin`` says about each zone on the ``days`` days from it on.

    Zones without any trips have means of 0.
    """
    start = origin - dt.timedelta(days=HISTORY_DAYS)
    recent = F.col("trip_date") >= F.lit(origin - dt.timedelta(days=RECENT_DAYS))
    past = (
        zone_days(zones, start, HISTORY_DAYS)
        .join(demand.where(F.col("trip_date").between(start, origin - dt.timedelta(days=1))), ["location_id", "trip_date"], "left")
        .groupBy("location_id", F.weekday("trip_date").alias("weekday"))
        .agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("all"), F.coalesce(F.sum(F.when(recent, F.col("trips"))), F.lit(0)).alias("recent"))
    )
    zone = Window.partitionBy("location_id")
    means = past.select(
        "location_id",
        "weekday",
        (F.sum("all").over(zone) / HISTORY_DAYS).alias("longer_mean"),
        (F.sum("recent").over(zone) / RECENT_DAYS).alias("recent_mean"),
        (F.col("all") / (HISTORY_DAYS // 7)).alias("weekday_mean"),
    )
    return zone_days(zones, origin, days).withColumn("weekday", F.weekday("trip_date")).join(means, ["location_id", "weekday"])


def forecast(demand: DataFrame, zones: DataFrame, origin: dt.date, days: int, trained_on: list[dt.date]) -> DataFrame:
    """``location_id, trip_date, actual_trips, predicted_trips`` for the ``days`` days from ``origin`` on.

    ``trained_on`` lists earlier origins; their ``days`` days must end before ``origin``.
    Predictions are at least 0 and rounded to 6 decimals, which hides the order of summation.
    """
    if any(past + dt.timedelta(days=days) > origin for past in trained_on):
        raise ValueError("a training period reaches into the days to forecast")

    def with_actual(start: dt.date) -> DataFrame:
        rows = known_before(demand, zones, start, days).join(demand, ["location_id", "trip_date"], "left")
        return rows.withColumn("trips", F.coalesce("trips", F.lit(0)))

    train = with_actual(trained_on[0])
    for past in trained_on[1:]:
        train = train.unionByName(with_actual(past))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LinearRegression(labelCol="trips").fit(vectors.transform(train))
    weighed = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return with_actual(origin).select(
        "location_id", "trip_date", F.col("trips").alias("actual_trips"),
        F.round(F.greatest(weighed, F.lit(0.0)), 6).alias("predicted_trips"),
    )
