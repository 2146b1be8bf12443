"""Sketch and zone-graph jobs against exact or brute-force results at sf0.01
and on the odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from farebox.jobs import analytics
from farebox.jobs.reference_sql import reference_sql
from tests.conftest import data_root, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


def test_approx_distinct_trips_within_five_percent(spark, sf001, duck):
    exact = duck.sql(
        """SELECT CAST(pickup_datetime AS DATE) AS d, COUNT(*) AS n,
                  COUNT(DISTINCT (pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount)) AS k
           FROM trip_extracts WHERE pickup_datetime IS NOT NULL GROUP BY 1"""
    ).df()
    exact["d"] = exact["d"].dt.date
    got = analytics.approx_distinct_trips_job(spark, sf001).toPandas()
    merged = exact.merge(got, left_on="d", right_on="trip_date")
    assert len(merged) == len(exact) == len(got)
    assert (merged["n"] == merged["raw_rows"]).all()
    assert ((merged["approx_trips"] - merged["k"]).abs() <= 0.05 * merged["k"]).all()


def test_approx_fare_quantiles_rank_error(spark, sf001, duck):
    staged = duck.sql(reference_sql("staged_trips")).df()
    staged = staged[staged["fare_amount"].notna()]
    staged["trip_date"] = staged["pickup_datetime"].dt.date
    got = analytics.approx_fare_quantiles_job(spark, sf001).toPandas()
    groups = dict(tuple(staged.groupby(["trip_date", "taxi_type"])))
    assert len(got) == len(groups)
    for row in got.itertuples():
        fares = np.sort(groups[(row.trip_date, row.taxi_type)]["fare_amount"].to_numpy())
        n = len(fares)
        assert row.trip_count == n
        for q, value in ((0.5, row.fare_p50), (0.9, row.fare_p90), (0.99, row.fare_p99)):
            ranks = np.nonzero(fares == value)[0] + 1
            assert len(ranks) > 0
            lo, hi = n * (q - 0.01), n * (q + 0.01)
            assert ((ranks >= np.floor(lo)) & (ranks <= np.ceil(hi))).any(), (q, value, n)


def test_heavy_zone_pairs_bounds(spark, sf001, duck):
    counts = duck.sql(
        """SELECT pu_location_id, do_location_id, COUNT(*) AS c FROM trip_extracts
           WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2"""
    ).df()
    n = counts["c"].sum()
    got = analytics.approx_heavy_zone_pairs_job(spark, sf001).toPandas()
    merged = counts.merge(got, on=["pu_location_id", "do_location_id"], how="left")
    must = merged[merged["c"] >= 0.002 * n]
    assert must["est_count"].notna().all()
    listed = merged[merged["est_count"].notna()]
    assert (listed["c"] >= 0.001 * n).all()
    assert ((listed["est_count"] - listed["c"]).abs() <= 0.0005 * n).all()


def _edges(duck):
    return duck.sql(
        f"""WITH staged AS ({reference_sql('staged_trips')})
            SELECT pu_location_id AS a, do_location_id AS b, COUNT(*) AS w FROM staged
            WHERE pu_location_id BETWEEN 1 AND 265 AND do_location_id BETWEEN 1 AND 265
              AND pu_location_id IN (SELECT location_id FROM taxi_zones)
              AND do_location_id IN (SELECT location_id FROM taxi_zones)
            GROUP BY 1, 2"""
    ).df()


def test_zone_flow_rank_matches_power_iteration(spark, sf001, duck):
    nodes = sorted(duck.sql("SELECT location_id FROM taxi_zones WHERE location_id BETWEEN 1 AND 265").df()["location_id"])
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in _edges(duck).itertuples():
        w[index[r.a], index[r.b]] += r.w
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = analytics.zone_flow_rank_job(spark, sf001).toPandas()
    assert len(got) == n
    assert got["flow_rank"].sum() == pytest.approx(1.0, abs=1e-9)
    for row in got.itertuples():
        assert row.flow_rank == pytest.approx(r[index[row.location_id]], abs=1e-9)


def test_zone_components_match_union_find(spark, sf001, duck):
    edges = _edges(duck)
    nodes = sorted(duck.sql("SELECT location_id FROM taxi_zones WHERE location_id BETWEEN 1 AND 265").df()["location_id"])
    total = edges["w"].sum()
    pair = {}
    for r in edges.itertuples():
        if r.a != r.b:
            k = (min(r.a, r.b), max(r.a, r.b))
            pair[k] = pair.get(k, 0) + r.w
    parent = {z: z for z in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), c in pair.items():
        if c >= 0.0005 * total:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {z: find(z) for z in nodes}
    got = analytics.zone_components_job(spark, sf001).toPandas()
    assert dict(zip(got["location_id"], got["component_id"])) == expected
