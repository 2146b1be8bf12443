"""Held-out accuracy of the trip models at sf0.01 and on the odd tables
(train before June, score June)."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

import pyspark.sql.functions as F
from farebox.jobs import common
from farebox.operators import forecast
from farebox.schema import DEDUP_KEY
from farebox.sources.seeds import load_taxi_zones
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(data_root(), request.param)


def _median(df, col):
    return df.where(F.col(col).isNotNull()).approxQuantile(col, [0.5], 0.0)[0]


def _join_on_key(pred, june, cols):
    a, b = pred.alias("p"), june.alias("j")
    cond = [F.col(f"p.{c}").eqNullSafe(F.col(f"j.{c}")) for c in DEDUP_KEY]
    return a.join(b, cond).select("p.*", *[F.col(f"j.{c}").alias(f"actual_{c}") for c in cols])


def test_forecast_ignores_what_comes_later(spark, sf001):
    zones = load_taxi_zones(spark, sf001).select("location_id")
    demand = forecast.daily_demand(common.staged(spark, sf001)).checkpoint()
    origin, past = dt.date(2024, 6, 1), [dt.date(2024, 4, 1), dt.date(2024, 5, 1)]
    predictions = [
        {(r["location_id"], r["trip_date"]): r["predicted_trips"] for r in forecast.forecast(known, zones, origin, 30, past).collect()}
        for known in (demand, demand.where(F.col("trip_date") < F.lit(origin)))
    ]
    assert predictions[0] == predictions[1]
    with pytest.raises(ValueError):
        forecast.forecast(demand, zones, origin, 30, [dt.date(2024, 5, 15)])
