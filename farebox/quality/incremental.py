"""Whole-table check results kept current per day.

The declared checks of staged trips and of the reports cover the whole table,
but a window refresh changes only a few days.  Every such check is additive:
its violations over the table are a function of per-day counts that add up.
So per-day partial counts are stored beside the table, together with a digest
of the names of the day's files.  Files are never changed in place, so a day whose
digest differs was written since, by whatever job, and is counted again.  The
result is the sum over the small counts table: a daily run reads the days that
changed, not the whole history.

Checks that are not additive (``unique``) are run over the whole table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import storage
from farebox.quality.checks import Check, result_rows, run_checks
from farebox.sinks.layout import DayPartitionedTable, by_day, overwrite_days, read_day_table


def _signature(checks: list[Check]) -> str:
    """Names a set of checks by what they count, rules of custom checks included."""
    text = "|".join(f"{c.check_name} {c.column} {c.partial_count()}" for c in checks)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def counts_table(table: DayPartitionedTable, checks: list[Check]) -> DayPartitionedTable:
    """The per-day partial counts of ``checks`` over ``table``."""
    schema = T.StructType(
        [T.StructField("day", T.DateType()), T.StructField("files", T.StringType())]
        + [T.StructField(f"p{i}", T.LongType()) for i in range(len(checks))]
    )
    path = f"{table.path.rstrip('/')}.checks-{_signature(checks)}"
    return DayPartitionedTable(path, schema, "day", None, small_days=True)


def files_by_day(stored: DataFrame, column: str) -> dict[dt.date, str]:
    """A digest of the names of each day's files, from the listing that Spark plans its scan with."""
    names = defaultdict(list)
    for path in stored.inputFiles():
        found = re.search(rf"/{column}=(\d{{4}}-\d\d-\d\d)/", path)
        if found:
            names[dt.date.fromisoformat(found[1])].append(path.rsplit("/", 1)[1])
    return {day: hashlib.sha1("|".join(sorted(files)).encode()).hexdigest() for day, files in names.items()}


def check_incrementally(spark: SparkSession, table: DayPartitionedTable, checks: list[Check]) -> DataFrame:
    """Check results for the whole ``table`` as it stands, counting only days that changed.

    Returns ``check_name, column_name, violations, passed`` like ``run_checks``.
    """
    if not all(c.additive for c in checks):
        return run_checks(read_day_table(spark, table), checks)
    part = table.partition_column
    stored = storage.read_parquet_or_empty(spark, table.path, table.stored_schema)
    files = files_by_day(stored, part)
    counts = counts_table(table, checks)
    counted = dict(read_day_table(spark, counts).select("day", "files").collect())
    changed = sorted(day for day, digest in files.items() if counted.get(day) != digest)
    if changed:
        digests = spark.createDataFrame([(day, files[day]) for day in changed], "day date, files string")
        per_day = (
            stored.where(F.col(part).isin(changed))
            .groupBy(F.col(part).alias("day"))
            .agg(*[c.partial_count().cast("long").alias(f"p{i}") for i, c in enumerate(checks)])
        )
        # One row for each changed day, so that an emptied day counts as nothing.
        per_day = F.broadcast(digests).join(per_day, "day", "left")
        overwrite_days(by_day(counts.with_day(per_day), counts), counts)
    totals = read_day_table(spark, counts).where(F.col("day").isin(list(files))).agg(
        *[F.coalesce(F.sum(f"p{i}"), F.lit(0)).alias(f"t{i}") for i in range(len(checks))]
    )
    return result_rows(totals, checks, [c.from_total(F.col(f"t{i}")) for i, c in enumerate(checks)])
