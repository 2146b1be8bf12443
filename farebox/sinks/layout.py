"""Parquet tables partitioned by day: their shape, reading and plain overwriting."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import storage


@dataclass(frozen=True)
class DayPartitionedTable:
    """A Parquet table partitioned by a day column.

    ``schema`` lists the data columns in output order.  The day column is
    ``partition_column``; when it is not one of the data columns it is derived
    from ``time_column`` and dropped when the table is read back.

    ``small_days`` marks tables whose rows per day are bounded by a fixed
    number of group keys (the reports); their days are spread over write tasks
    by hash.  Other tables (staged trips, whose days grow with the data) are
    written through a rebalance that splits large days.
    """

    path: str
    schema: T.StructType
    partition_column: str
    time_column: str | None = None
    small_days: bool = False

    @property
    def stored_schema(self) -> T.StructType:
        names = self.schema.fieldNames()
        if self.partition_column in names:
            fields = [f for f in self.schema.fields if f.name != self.partition_column]
            fields.append(self.schema[self.partition_column])
        else:
            fields = list(self.schema.fields) + [T.StructField(self.partition_column, T.DateType())]
        return T.StructType(fields)

    def day(self) -> Column:
        if self.partition_column in self.schema.fieldNames():
            return F.col(self.partition_column)
        return F.to_date(F.col(self.time_column))

    def with_day(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(f.name) for f in self.schema.fields if f.name != self.partition_column],
            self.day().alias(self.partition_column),
        )


def read_day_table(spark: SparkSession, table: DayPartitionedTable) -> DataFrame:
    """The table's rows with its data columns in order (empty if absent)."""
    stored = storage.read_parquet_or_empty(spark, table.path, table.stored_schema)
    return stored.select(*table.schema.fieldNames())


def day_layout(df: DataFrame, day_column: str, small_days: bool = False) -> DataFrame:
    """Group rows by day before a partitioned write, so each day is written as
    a few files rather than one per task.

    Large tables use the rebalance hint: adaptive execution splits a large day
    over several tasks and merges small ones, with no sampling pass and no day
    forced into one task.  Tables with small, bounded days are hashed by day
    over the shuffle partitions, which writes their many small days in
    parallel instead of merging them into one task.
    """
    if small_days:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(max(n, 1), day_column)
    return df.hint("rebalance", day_column)


def by_day(df: DataFrame, table: DayPartitionedTable) -> DataFrame:
    """Rows with the day column, laid out for a write partitioned by it."""
    return day_layout(df, table.partition_column, table.small_days)


def overwrite_days(rows: DataFrame, table: DayPartitionedTable) -> None:
    """Overwrites the days that ``rows`` holds; other days are untouched."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(table.partition_column)
        .parquet(table.path)
    )


def stored_days(spark: SparkSession, path: str, column: str) -> list[dt.date]:
    """The day folders under ``path``."""
    prefix = f"{column}="
    names = (name for name in storage.list_children(spark, path) if name.startswith(prefix))
    return sorted(dt.date.fromisoformat(name[len(prefix) :]) for name in names if name != f"{prefix}__HIVE_DEFAULT_PARTITION__")


def days_of(spark: SparkSession, table: DayPartitionedTable, days: list[dt.date]) -> DataFrame:
    """The rows of some days, read from their folders only."""
    stored = storage.read_parquet_or_empty(spark, table.path, table.stored_schema)
    return stored.where(F.col(table.partition_column).isin(days)).select(*table.schema.fieldNames())
