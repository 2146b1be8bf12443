"""Day replacements that stop at any step, with other windows in between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from farebox import storage
from farebox.sinks import journal
from farebox.sinks.tables import (
    DayPartitionedTable,
    prepare_time_window,
    read_day_table,
    replace_days,
    replace_time_window,
)

SCHEMA = T.StructType([T.StructField("at", T.TimestampNTZType()), T.StructField("version", T.IntegerType())])
HOURS = [dt.datetime(2024, 3, d, h) for d in range(1, 7) for h in (3, 9, 15, 21)]
NOON = {d: dt.datetime(2024, 3, d, 12) for d in range(1, 7)}


@pytest.fixture
def table(tmp_path):
    return DayPartitionedTable(str(tmp_path / "trips"), SCHEMA, "day", "at")


def rows(spark, version, hours=HOURS):
    return spark.createDataFrame([(h, version) for h in hours], SCHEMA)


def content(spark, table):
    return {r["at"]: r["version"] for r in read_day_table(spark, table).collect()}


@pytest.mark.parametrize("step", ["rows written", "intent recorded", "some days", "all days", "spark lost a day"])
def test_neighbouring_windows_keep_the_newest_rows(spark, table, monkeypatch, step):
    replace_time_window(rows(spark, 1), table, HOURS[0], dt.datetime(2024, 3, 7))
    if step == "rows written":
        with monkeypatch.context() as patch:
            patch.setattr(storage, "write_file", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                prepare_time_window(rows(spark, 2), table, NOON[2], NOON[4])
    else:
        stopped = prepare_time_window(rows(spark, 2), table, NOON[2], NOON[4])
        if step == "some days":
            stopped.publish(stopped.days[:2])
        elif step == "all days":
            stopped.publish()
        elif step == "spark lost a day":
            # A commit that stops can leave a day without files.
            storage.delete(spark, storage.partition_dir(table.path, "day", "2024-03-02"))
    replace_time_window(rows(spark, 3), table, NOON[1], NOON[2])
    between = content(spark, table)
    middle = 1 if step == "rows written" else 2
    assert between == {h: 3 if NOON[1] <= h < NOON[2] else middle if NOON[2] <= h < NOON[4] else 1 for h in HOURS}
    replace_time_window(rows(spark, 4), table, NOON[4], NOON[5])
    done = replace_time_window(rows(spark, 5), table, NOON[2], NOON[4])
    assert done.completed == 0
    want = {h: 3 if h < NOON[2] else 5 if h < NOON[4] else 4 for h in HOURS if NOON[1] <= h < NOON[5]}
    assert content(spark, table) == {h: want.get(h, 1) for h in HOURS}


def test_days_without_new_rows_are_emptied(spark, table):
    replace_time_window(rows(spark, 1), table, HOURS[0], dt.datetime(2024, 3, 7))
    done = replace_days(rows(spark, 2, HOURS[4:6]), table, [dt.date(2024, 3, 2), dt.date(2024, 3, 3)])
    assert (done.written_days, done.removed_days) == ([dt.date(2024, 3, 2)], [dt.date(2024, 3, 3)])
    assert content(spark, table) == {h: 2 if h in HOURS[4:6] else 1 for h in HOURS if h.day not in (2, 3) or h in HOURS[4:6]}


def test_rows_may_come_from_the_table_itself(spark, table):
    replace_days(rows(spark, 1), table)
    own = read_day_table(spark, table).selectExpr("at", "version + 1 as version")
    replace_days(own, table)
    assert set(content(spark, table).values()) == {2}
    assert not storage.list_children(spark, journal.journal_root(table))
