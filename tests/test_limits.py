"""Results that must not depend on round limits or on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from farebox.functions.coerce import to_utc_timestamp_ntz
from farebox.operators.graph import connected_components, pagerank


def test_a_long_chain_is_one_component(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 31)], "location_id long")
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)], "a long, b long")
    assert {r["component_id"] for r in connected_components(nodes, links).collect()} == {1}


def test_unfinished_ranks_are_an_error(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (1, 3, 5)], "src long, dst long, w long")
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iterations=2)


def test_dates_are_the_same_in_every_time_zone(spark):
    rows = spark.createDataFrame([("2024-01-01",), ("2024-01-01 10:00:00-05:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r[0] for r in rows.select(to_utc_timestamp_ntz("t", T.StringType())).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 15)]
