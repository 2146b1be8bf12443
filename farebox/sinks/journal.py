"""Day replacements that survive a stop at any step.

A replacement first writes the complete new days to an entry of its own beside the table
(``<table>.journal/<entry>``) and then records its intent there: the days that it replaces.
Only then does it touch the table.  Whoever writes to the table next, for whatever
window, publishes the days of recorded but unfinished entries again.

So a run that stops before its intent is recorded has changed nothing, and one that
stops later is carried out in full before newer rows come in.  Publishing overwrites whole
days, so doing it twice changes nothing.  A table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.sinks.layout import DayPartitionedTable, by_day, overwrite_days, stored_days

INTENT = "intent.json"
DONE = "done"


def journal_root(table: DayPartitionedTable) -> str:
    return table.path.rstrip("/") + ".journal"


@dataclass(frozen=True)
class DayReplacement:
    """A recorded replacement: ``days`` get the rows stored in ``folder``, or none."""

    spark: SparkSession
    table: DayPartitionedTable
    folder: str
    days: list[dt.date]

    @property
    def written_days(self) -> list[dt.date]:
        """Days that have new rows, by the files written for them."""
        written = stored_days(self.spark, f"{self.folder}/rows", self.table.partition_column)
        return [day for day in written if day in set(self.days)]

    def publish(self, days: list[dt.date] | None = None) -> list[dt.date]:
        """Overwrites the table's days, all or the given ones; returns those that lost all rows."""
        days = self.days if days is None else days
        rows = storage.read_parquet_or_empty(self.spark, f"{self.folder}/rows", self.table.stored_schema)
        prepared = stored_days(self.spark, f"{self.folder}/rows", self.table.partition_column)
        written = sorted(set(prepared) & set(days))
        if written and written != prepared:
            rows = rows.where(F.col(self.table.partition_column).isin(written))
        if written:
            overwrite_days(rows, self.table)
        present = stored_days(self.spark, self.table.path, self.table.partition_column)
        emptied = sorted(set(present) & set(days) - set(written))
        columns = [f for f in self.table.stored_schema.fields if f.name != self.table.partition_column]
        for day in emptied:
            nothing = self.spark.createDataFrame([], type(self.table.schema)(columns))
            nothing.write.mode("overwrite").parquet(
                storage.partition_dir(self.table.path, self.table.partition_column, day)
            )
        return emptied

    def finish(self) -> None:
        """Records that all days are published."""
        storage.touch(self.spark, f"{self.folder}/{DONE}")


def write_beside(rows: DataFrame, table: DayPartitionedTable) -> str:
    """Writes complete new days beside the table; without an intent they change nothing."""
    stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{journal_root(table)}/{stamp}"
    by_day(rows, table).write.partitionBy(table.partition_column).parquet(f"{folder}/rows")
    return folder


def record(spark: SparkSession, table: DayPartitionedTable, folder: str, days: list[dt.date]) -> DayReplacement:
    """Records the intent to replace ``days`` by the rows written to ``folder``."""
    intent = json.dumps([day.isoformat() for day in days])
    storage.write_file(spark, f"{folder}/{INTENT}", intent.encode())
    return DayReplacement(spark, table, folder, sorted(days))


def prepare(rows: DataFrame, table: DayPartitionedTable, days: list[dt.date] | None = None) -> DayReplacement:
    """Writes ``rows``, which have the day column, beside the table and records the intent.

    Without ``days`` the days of the rows are replaced.  The rows may come from the table itself.
    """
    spark, folder = rows.sparkSession, write_beside(rows, table)
    return record(spark, table, folder, stored_days(spark, f"{folder}/rows", table.partition_column) if days is None else days)


def complete_replacements(spark: SparkSession, table: DayPartitionedTable) -> int:
    """Carries out what stopped runs recorded but didn't finish, oldest first; returns how many."""
    completed = 0
    for name in sorted(storage.list_children(spark, journal_root(table))):
        folder = f"{journal_root(table)}/{name}"
        if storage.exists(spark, f"{folder}/{DONE}") or not storage.exists(spark, f"{folder}/{INTENT}"):
            continue
        days = json.loads(storage.read_file(spark, f"{folder}/{INTENT}"))
        entry = DayReplacement(spark, table, folder, [dt.date.fromisoformat(day) for day in days])
        entry.publish()
        entry.finish()
        completed += 1
    return completed
