"""Keep staged trips (and the daily trips report) current from a stream of
raw extracts.

Each micro-batch appends its valid rows to a table of arrived rows, partitioned by
pickup day.  Only the days a batch touches are rewritten, in the staged table and,
optionally, in the trips report.  In a day that is staged already, only the trips that
the batch brings are built again, from all their arrived rows; the other staged rows are
written as they are.  So what travels grows with the batch, not with the days it touches.

The merge takes the same maximum as batch staging (latest extraction, fixed
tie order), and a maximum does not care about arrival order or batch split,
so after every row has arrived the tables equal a batch run over all rows.
Replaying a batch after a restart appends the same rows again, which changes no
maximum.  A batch notes its days before it changes them; those that a stop left open are
built from all arrived rows by the next batch, whatever the stop left of them.  The
stream's checkpoint records which files were already taken.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox import storage
from farebox.functions.datetimes import Moment, as_datetime
from farebox.operators.clean import in_window, valid_trips
from farebox.operators.dedup import keep_latest
from farebox.operators.enrich import Lookups, enrich
from farebox.operators.reports import trips_report
from farebox.operators.staging import staged_columns
from farebox.plans.trips import TripWarehouse
from farebox.schema import DEDUP_KEY, RAW_SCHEMA
from farebox.sinks.journal import complete_replacements
from farebox.sinks.layout import days_of, overwrite_days, stored_days
from farebox.sinks.tables import DayPartitionedTable, append_table, replace_days


#: Arrived rows of one day that a task takes at most, on average.
ROWS_PER_TASK = 2_000_000

#: Each batch adds files to the days it touches.  A day with more than this many for each
#: of its tasks is built anew, which gathers its rows in few files again.
FILES_PER_TASK = 16

#: The marks of a batch's trips go to every task, as at most this many words of 64 bits.
MAX_WORDS = 1 << 20


def arrived_table(wh: TripWarehouse) -> DayPartitionedTable:
    """Valid raw rows as they arrived, partitioned by pickup day."""
    return DayPartitionedTable(f"{wh.root.rstrip('/')}/latest_raw", RAW_SCHEMA, "pickup_date", "pickup_datetime")


def latest_by_day(arrived: DataFrame, parts: int) -> DataFrame:
    """The latest row of each trip, with each pickup day in at most ``parts`` tasks.

    The shuffle that brings a trip's rows together also lays them out for a write by day.
    """
    placed = arrived.withColumn("__day", F.to_date("pickup_datetime")).withColumn("__part", F.pmod(F.hash("pickup_datetime"), F.lit(parts)))
    return keep_latest(placed.repartition("__day", "__part"), ["__day", "__part", *DEDUP_KEY]).drop("__day", "__part")


def _word(words: int) -> Column:
    return F.pmod(F.xxhash64(*DEDUP_KEY), F.lit(words))


def _bit() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(*DEDUP_KEY), F.lit(64)))


@dataclass(frozen=True)
class TripMarks:
    """One bit for each of some trips, found by their key.

    Other trips may share a bit.  They count as marked too, in raw and in staged rows alike.
    """

    bits: DataFrame
    words: int

    @classmethod
    def of(cls, trips: DataFrame, count: int) -> TripMarks:
        """Marks ``count`` trips, with 16 bits for each while ``MAX_WORDS`` allows it."""
        words = min(1 + count // 4, MAX_WORDS)
        marks = trips.select(_word(words).alias("__word"), _bit().alias("__bit"))
        return cls(marks.groupBy("__word").agg(F.bit_or("__bit").alias("__bits")), words)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        same = (_word(self.words) == F.col("__word")) & (F.col("__bits").bitwiseAND(_bit()) != 0)
        return rows.join(F.broadcast(self.bits), same, how)

    def marked(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def unmarked(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")


@dataclass(frozen=True)
class OpenDays:
    """Notes of the days that batches are changing, one file for each batch, in ``folder``."""

    spark: SparkSession
    folder: str

    def left(self) -> dict[str, list[dt.date]]:
        """The notes of stopped batches, by name."""
        names = set(storage.list_children(self.spark, self.folder))
        notes = sorted(n for n in names if n.endswith(".json") and f"{n}.done" not in names)
        read = {n: json.loads(storage.read_file(self.spark, f"{self.folder}/{n}")) for n in notes}
        return {n: [dt.date.fromisoformat(day) for day in days] for n, days in read.items()}

    def begin(self, days: list[dt.date]) -> str:
        name = f"{uuid.uuid4().hex}.json"
        storage.write_file(self.spark, f"{self.folder}/{name}", json.dumps([day.isoformat() for day in days]).encode())
        return name

    def end(self, own: str, left: dict[str, list[dt.date]]) -> None:
        """All days are whole again, those of stopped batches first."""
        for name in left:
            storage.touch(self.spark, f"{self.folder}/{name}.done")
        # This batch made its note itself.
        storage.delete(self.spark, f"{self.folder}/{own}")


#: Staged rows take some 20 times their size in files while a task sorts them by day.
READ_BYTES = 16 << 20


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Tasks read at most ``READ_BYTES``, so that a write can sort what each reads in memory."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, READ_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@dataclass
class StagingUpsert:
    """``foreachBatch`` handler that upserts staged trips by trip key."""

    wh: TripWarehouse
    lookups: Lookups
    start: Moment
    end: Moment
    update_report: bool = False

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arrived = arrived_table(self.wh)
        # What other runs left half replaced comes first.
        for table in (arrived, self.wh.staged):
            complete_replacements(spark, table)
        valid = arrived.with_day(valid_trips(in_window(batch, "pickup_datetime", self.start, self.end)))
        # At most the window's days.
        arrivals = dict(valid.groupBy(arrived.partition_column).count().collect())
        open_days = OpenDays(spark, f"{arrived.path}.open")
        left = open_days.left()
        days = sorted({*arrivals, *(day for noted in left.values() for day in noted)})
        if not days:
            return
        note = open_days.begin(days)
        append_table(valid, arrived.path, arrived.partition_column)
        self._stage(valid, arrivals, days, {day for noted in left.values() for day in noted})
        if self.update_report:
            replace_days(trips_report(days_of(spark, self.wh.staged, days)), self.wh.report("trips_report"), days)
        open_days.end(note, left)

    def _stage(self, valid: DataFrame, arrivals: dict[dt.date, int], days: list[dt.date], damaged: set[dt.date]) -> None:
        """Brings the staged rows of ``days`` up to date with the arrived rows."""
        spark, staged, arrived = valid.sparkSession, self.wh.staged, arrived_table(self.wh)
        stored = days_of(spark, arrived, days)
        largest = stored.groupBy(F.to_date("pickup_datetime")).count().agg(F.max("count")).first()[0] or 0
        parts = 1 + largest // ROWS_PER_TASK

        def few_files(day: dt.date) -> bool:
            files = storage.list_children(spark, storage.partition_dir(staged.path, staged.partition_column, day))
            return len(files) <= FILES_PER_TASK * parts

        present = set(stored_days(spark, staged.path, staged.partition_column)) & set(days) - damaged
        kept = sorted(filter(few_files, present))
        if not kept:
            overwrite_days(staged.with_day(self._staged_rows(stored, parts)), staged)
            return
        marks = TripMarks.of(valid.where(arrived.day().isin(kept)), sum(arrivals[day] for day in kept))
        fresh = days_of(spark, arrived, sorted(set(days) - set(kept)))
        changed = self._staged_rows(fresh.unionByName(marks.marked(days_of(spark, arrived, kept))), parts)
        unchanged = marks.unmarked(days_of(spark, staged, kept))
        with small_reads(spark):
            overwrite_days(staged.with_day(changed.unionByName(unchanged)), staged)

    def _staged_rows(self, arrived: DataFrame, parts: int) -> DataFrame:
        return staged_columns(enrich(latest_by_day(arrived, parts), self.lookups))


def raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw extracts arriving as Parquet files in ``source_dir``."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_staging_stream(
    spark: SparkSession,
    source_dir: str,
    lookups: Lookups,
    wh: TripWarehouse,
    start: Moment,
    end: Moment,
    checkpoint_dir: str,
    *,
    update_report: bool = False,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upserting stream.  With ``available_now`` it processes the
    files present now, batch by batch, and stops; otherwise it keeps running."""
    handler = StagingUpsert(wh, lookups, as_datetime(start), as_datetime(end), update_report)
    writer = raw_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

