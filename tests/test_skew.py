"""A third of all rows are copies of one trip, and one pickup zone is hot.

Results must stay exact; the plans must cut hot groups down before the
shuffle (partial window limit, partial aggregation).
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from farebox.operators import audits
from farebox.operators.dedup import keep_latest
from farebox.operators.enrich import Lookups
from farebox.operators.reports import trips_report
from farebox.operators.staging import stage_trips
from farebox.schema import DEDUP_KEY, PAYMENT_SCHEMA, RATE_CODE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, ZONE_SCHEMA

T0 = dt.datetime(2024, 2, 1)
RUNS = [dt.datetime(2024, 2, d, 3, 15) for d in (2, 3, 5)]


def _rows(n: int = 3000) -> list[tuple]:
    rnd = random.Random(7)
    hot = (T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=9, minutes=20), "yellow", 1, 3.0, 1,
           15.0, 2.0, 0.0, 17.0, 132, 48, 1, 2.5, 1)
    rows = []
    for i in range(n // 3):
        run = RUNS[i % 3]
        tip = 2.0 if run != RUNS[2] else 3.5   # the last run corrects the tip
        total = 17.0 if run != RUNS[2] else 18.5
        rows.append(hot[:7] + (tip, 0.0, total) + hot[10:] + (run,))
    for i in range(n - len(rows)):
        p = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        zone = 132 if rnd.random() < 0.5 else rnd.randrange(1, 10)
        fare = round(rnd.uniform(3, 60), 2)
        rows.append((p, p + dt.timedelta(minutes=rnd.randrange(1, 50)), rnd.choice(["yellow", "green"]),
                     rnd.randrange(0, 5), round(rnd.uniform(0, 20), 2), rnd.randrange(0, 7), fare,
                     round(rnd.uniform(0, 10), 2), 0.0, fare + 1.0, zone, rnd.randrange(1, 10), 1, 2.5, 2,
                     rnd.choice(RUNS)))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_rows(), RAW_SCHEMA).repartition(16)


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups(
        payments=spark.createDataFrame([(i, f"p{i}") for i in range(7)], PAYMENT_SCHEMA),
        rate_codes=spark.createDataFrame([(1, "standard")], RATE_CODE_SCHEMA),
        zones=spark.createDataFrame([(i, f"b{i % 3}", f"z{i}", "Boro Zone") for i in list(range(1, 10)) + [48, 132]],
                                    ZONE_SCHEMA),
    )


def _pandas(rows):
    return pd.DataFrame(rows, columns=RAW_COLUMNS)


def test_hot_key_dedup_keeps_the_latest_copy(spark, skewed):
    got = keep_latest(skewed).toPandas()
    pdf = _pandas(_rows())
    expected_keys = pdf[DEDUP_KEY].astype(str).drop_duplicates()
    assert len(got) == len(expected_keys)
    hot = got[(got.pu_location_id == 132) & (got.fare_amount == 15.0) & (got.trip_distance == 3.0)]
    assert len(hot) == 1 and hot.iloc[0].tip_amount == 3.5 and hot.iloc[0].extracted_at == RUNS[2]


def test_hot_key_audits(spark, skewed):
    dup = audits.duplicate_audit(skewed).toPandas()
    pdf = _pandas(_rows())
    assert dup["raw_rows"].sum() == len(pdf)
    assert dup["exact_repeat_rows"].sum() == len(pdf) - len(pdf.drop_duplicates())
    corrections = audits.correction_audit(skewed).toPandas()
    hot = corrections[corrections.fare_amount == 15.0]
    assert len(hot) == 1
    assert (hot.iloc[0].old_tip, hot.iloc[0].new_tip) == (2.0, 3.5)


def test_hot_zone_report_matches_pandas(spark, skewed, lookups):
    staged = stage_trips(skewed, lookups, T0, T0 + dt.timedelta(days=30))
    got = trips_report(staged).toPandas()
    ref = staged.toPandas()
    ref["trip_date"] = ref.pickup_datetime.dt.date
    counts = ref.groupby(["trip_date", "taxi_type", "payment_type_name"], dropna=False).size()
    assert got["trip_count"].sum() == len(ref)
    merged = got.set_index(["trip_date", "taxi_type", "payment_type_name"])["trip_count"]
    assert merged.sort_index().tolist() == counts.sort_index().tolist()
