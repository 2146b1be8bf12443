"""Streaming staging on small hand-built extracts: arrival order, batch split
and a restart from the checkpoint must not change the final tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pyspark.sql.functions as F
import pytest

from farebox.jobs import common
from farebox.operators.dedup import keep_latest
from farebox.operators.enrich import Lookups
from farebox.operators.reports import trips_report
from farebox.operators.staging import stage_trips
from farebox.plans.trips import TripWarehouse
from farebox.schema import PAYMENT_SCHEMA, RATE_CODE_SCHEMA, RAW_SCHEMA, ZONE_SCHEMA
from farebox.sinks.layout import overwrite_days
from farebox.sinks.tables import read_day_table
from farebox.streaming import staging
from farebox.streaming.late import late_row_counts
from farebox.streaming.staging import StagingUpsert, latest_by_day, raw_stream, start_staging_stream
from tests.frames import assert_same_rows

T0 = dt.datetime(2024, 3, 5, 8, 0, 0)


def _trip(minute, fare, tip, extracted_day, taxi="yellow", pu=1, payment=1, total=None):
    pickup = T0 + dt.timedelta(minutes=minute)
    return (
        pickup, pickup + dt.timedelta(minutes=12), taxi, 1, 2.5, payment, fare, tip, 0.0,
        total if total is not None else fare + (tip or 0.0), pu, 2, 1, 2.5, 1,
        dt.datetime(2024, 3, extracted_day, 3, 15),
    )


def _rows():
    return [
        _trip(0, 10.0, 1.0, 6),
        _trip(0, 10.0, 2.0, 8),            # later extraction with a corrected tip wins
        _trip(5, 12.0, 0.0, 6),
        _trip(5, 12.0, -1.0, 9),           # invalid newer copy must not displace the valid one
        _trip(9, 8.0, None, 6, taxi="green"),
        _trip(9, 8.0, None, 6, taxi="yellow"),  # same key, other type: one staged row
        _trip(60 * 24, 20.0, 3.0, 7, pu=264),
        _trip(60 * 24 + 1, -5.0, 0.0, 7),  # rejected fare
        _trip(60 * 24 * 2, 7.0, 0.0, 8, payment=7),  # unmatched payment code
        _trip(60 * 24 * 2, 7.0, 0.0, 8, payment=7),  # exact repeat
    ]


def _lookups(spark):
    return Lookups(
        payments=spark.createDataFrame([(1, "card"), (2, "cash")], PAYMENT_SCHEMA),
        rate_codes=spark.createDataFrame([(1, "standard"), (99, "unknown")], RATE_CODE_SCHEMA),
        zones=spark.createDataFrame(
            [(1, "Borough A", "Zone 1", "Airports"), (2, "Borough B", "Zone 2", "Boro Zone"),
             (264, "Unknown", "Unassigned", "N/A")],
            ZONE_SCHEMA,
        ),
    )


def _land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_under_any_order_and_restart(spark):
    root = tempfile.mkdtemp(prefix="farebox-stream-test-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = TripWarehouse(f"{root}/tables")
    lk = _lookups(spark)
    rows = _rows()
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    # Newest extractions arrive first, the rest after a restart.
    first, second = rows[1::2], rows[0::2]
    _land(spark, landing, first[:3])
    _land(spark, landing, first[3:])
    start_staging_stream(spark, landing, lk, wh, start, end, checkpoint, update_report=True).awaitTermination()
    _land(spark, landing, second)
    start_staging_stream(spark, landing, lk, wh, start, end, checkpoint, update_report=True).awaitTermination()
    # A third run with nothing new changes nothing.
    start_staging_stream(spark, landing, lk, wh, start, end, checkpoint, update_report=True).awaitTermination()

    expected = stage_trips(spark.createDataFrame(rows, RAW_SCHEMA), lk, start, end)
    staged = read_day_table(spark, wh.staged)
    assert_same_rows(staged, expected.toPandas())
    assert staged.count() == 5
    report = read_day_table(spark, wh.report("trips_report"))
    assert_same_rows(report, trips_report(expected).toPandas())


def test_latest_rows_are_found_and_laid_out_in_one_shuffle(spark):
    rows = spark.createDataFrame(_rows(), RAW_SCHEMA)
    latest = latest_by_day(rows, 2)
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert_same_rows(latest, keep_latest(rows).toPandas())


def _upsert(spark):
    wh = TripWarehouse(f"{tempfile.mkdtemp(prefix='farebox-stream-test-')}/tables")
    return StagingUpsert(wh, _lookups(spark), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), update_report=True)


def _assert_current(spark, upsert, rows):
    expected = stage_trips(spark.createDataFrame(rows, RAW_SCHEMA), upsert.lookups, upsert.start, upsert.end)
    assert_same_rows(read_day_table(spark, upsert.wh.staged), expected.toPandas())
    assert_same_rows(read_day_table(spark, upsert.wh.report("trips_report")), trips_report(expected).toPandas())


def test_a_late_row_sends_only_its_own_trip_through_the_shuffle(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(staging, "latest_by_day", lambda rows, parts: sent.append(rows.count()) or latest_by_day(rows, parts))
    upsert = _upsert(spark)
    first = [_trip(minute, 10.0, 1.0, 6) for minute in range(600)]
    late = [_trip(7, 10.0, 3.0, 9), _trip(8, 10.0, 3.0, 5), _trip(601, 10.0, 1.0, 9), _trip(60 * 24, 9.0, 1.0, 9)]
    upsert(spark.createDataFrame(first, RAW_SCHEMA), 0)
    upsert(spark.createDataFrame(late, RAW_SCHEMA), 1)
    assert sent[0] == 600
    # The late rows, the older ones of their trips and some that share a mark with them.
    assert 6 <= sent[1] < 150
    _assert_current(spark, upsert, first + late)


def test_days_that_a_stop_left_damaged_are_built_from_all_arrived_rows(spark, monkeypatch):
    upsert = _upsert(spark)
    first = [_trip(minute, 10.0, 1.0, 6) for minute in range(50)]
    late, other = [_trip(7, 10.0, 3.0, 9)], [_trip(60 * 24, 9.0, 1.0, 9)]
    upsert(spark.createDataFrame(first, RAW_SCHEMA), 0)

    def stop_half_way(rows, table):
        overwrite_days(rows.limit(1), table)
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(staging, "overwrite_days", stop_half_way)
        with pytest.raises(InterruptedError):
            upsert(spark.createDataFrame(late, RAW_SCHEMA), 1)
    assert read_day_table(spark, upsert.wh.staged).count() == 1
    upsert(spark.createDataFrame(other, RAW_SCHEMA), 2)
    _assert_current(spark, upsert, first + late + other)


def test_days_of_many_files_are_gathered_again(spark, monkeypatch):
    monkeypatch.setattr(staging, "FILES_PER_TASK", 2)
    upsert = _upsert(spark)
    rows = [_trip(minute, 10.0, 1.0, 6) for minute in range(6)]
    files = []
    for epoch, row in enumerate(rows):
        upsert(spark.createDataFrame([row], RAW_SCHEMA), epoch)
        files.append(len(read_day_table(spark, upsert.wh.staged).inputFiles()))
    assert max(files) <= 4 and files[-1] < len(rows)
    _assert_current(spark, upsert, rows)


def test_late_rows_are_dropped_after_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="farebox-late-test-")
    landing = f"{root}/landing"
    early, later = _trip(0, 10.0, 1.0, 6), _trip(60 * 24 * 30, 10.0, 1.0, 6)
    # Files are taken in modification-time order, so space the landings out.
    _land(spark, landing, [early])
    time.sleep(1.5)
    _land(spark, landing, [later])
    time.sleep(1.5)
    # Late rows are judged against the watermark the batch before last set,
    # so one more batch passes before the March row below counts as late.
    _land(spark, landing, [_trip(60 * 24 * 30 + 5, 10.0, 1.0, 6)])
    time.sleep(1.5)
    _land(spark, landing, [_trip(1, 11.0, 1.0, 6)])  # 30 days behind: too late for 14 days
    query = (
        late_row_counts(raw_stream(spark, landing), "14 days").writeStream.outputMode("append")
        .format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/ckpt")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = spark.read.schema("trip_date date, row_count bigint").parquet(f"{root}/out").collect()
    assert {(r.trip_date, r.row_count) for r in got} == {(dt.date(2024, 3, 5), 1)}
    dropped = sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])
    assert dropped == 1


def test_common_staged_is_unchanged_by_streaming_imports(spark, sf0001):
    assert common.staged(spark, sf0001).where(F.col("pickup_datetime").isNull()).count() == 0
