"""Trips under way, waits, profile versions and copies on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from farebox import storage
from farebox.jobs.players import copy_profiles
from farebox.operators.fleet import next_pickup_waits, peak_usage
from farebox.operators.players import VERSIONED, profile_history

TRIPS = "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id long, do_location_id long"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def usage(spark, *trips):
    rows = [("green", begins, ends, 1, 1) for begins, ends in trips]
    return {r["service_date"].day: (r["peak_trips"], r["peak_start"]) for r in peak_usage(spark.createDataFrame(rows, TRIPS)).collect()}


def test_trips_past_midnight_count_on_every_day_they_touch(spark):
    assert usage(spark, (at(1, 23), at(4, 1)), (at(1, 23, 30), at(2, 0, 10)), (at(4, 2), at(4, 3))) == {
        1: (2, at(1, 23, 30)), 2: (2, at(2)), 3: (1, at(3)), 4: (1, at(4))
    }


def test_trips_that_only_touch_do_not_overlap(spark):
    assert usage(spark, (at(1, 1), at(1, 2)), (at(1, 2), at(1, 3)), (at(1, 2), at(1, 2))) == {1: (1, at(1, 1))}


def test_a_trip_ending_at_midnight_leaves_the_next_day_free(spark):
    assert usage(spark, (at(1, 22), at(2)), (at(5, 1), at(5, 2))) == {1: (1, at(1, 22)), 5: (1, at(5, 1))}


def test_no_trips_give_no_rows(spark):
    assert usage(spark) == {}
    assert next_pickup_waits(spark.createDataFrame([], TRIPS)).collect() == []


def test_waits_reach_over_days_and_skip_pickups_at_the_dropoff(spark):
    rows = [
        ("green", at(1, 1), at(1, 2), 7, 3),
        ("green", at(1, 1), at(1, 2, 30), 7, 3),
        ("green", at(1, 2, 30), at(1, 4), 3, None),  # starts as the second ends
        ("green", at(4, 2, 30), at(4, 5), 3, 3),
        ("yellow", at(1, 3), at(1, 4), 3, 9),  # another taxi type
    ]
    found = {(r[0], r[1], r[2]): tuple(r)[3:] for r in next_pickup_waits(spark.createDataFrame(rows, TRIPS)).collect()}
    assert found == {
        (3, "green", 2): (2, 0, (30 + 3 * 1440) / 2),
        (3, "green", 5): (1, 1, None),
        (9, "yellow", 4): (1, 1, None),
    }


def test_profile_versions_reach_over_months_and_return_to_earlier_values(spark):
    schema = "player_id long, fetched_at timestamp_ntz, username string, name string, title string, country string, " \
             "followers long, status string, is_streamer boolean, joined timestamp_ntz, bio string"

    def fetch(month, day, title):
        return (1, dt.datetime(2024, month, day), "ann", None, title, "NL", 5, "basic", False, at(1), "")

    rows = [fetch(1, 5, None), fetch(1, 9, None), fetch(1, 9, None), fetch(2, 1, None), fetch(2, 3, "GM"), fetch(3, 1, "GM"), fetch(3, 2, None)]
    history = profile_history(spark.createDataFrame(rows, schema))
    assert history.columns == ["player_id", "valid_from", "valid_to", *VERSIONED]
    assert sorted((r["valid_from"], r["valid_to"], r["title"]) for r in history.where("valid_to is not null").collect()) == [
        (dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 3), None), (dt.datetime(2024, 2, 3), dt.datetime(2024, 3, 2), "GM")
    ]
    assert [(r["valid_from"], r["title"]) for r in history.where("valid_to is null").collect()] == [(dt.datetime(2024, 3, 2), None)]


def test_a_copy_takes_over_the_columns_of_its_source(spark):
    path = f"{storage.new_workspace(spark, 'copies')}/players"
    copy_profiles(spark, spark.createDataFrame([(1, "ann", "x")], "player_id long, name string, bio string"), path)
    changed = spark.createDataFrame([(" ", "7"), (None, "7"), (None, "7")], "name string, player_id string")
    copied = copy_profiles(spark, changed, path)
    assert copied.dtypes == changed.dtypes
    assert sorted(map(str, copied.collect())) == sorted(map(str, changed.collect()))
    assert copy_profiles(spark, changed.limit(0), path).dtypes == changed.dtypes
