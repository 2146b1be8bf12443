"""Ingest monthly source files into the typed raw trips table.

Each scan part (one taxi type and physical schema) is harmonised and coerced
on its own, then all parts are concatenated.  The whole ingest is narrow: one
stage of scan, project and union, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.datetimes import Moment, ts_literal
from farebox.operators.harmonise import coerce_raw, harmonise
from farebox.schema import RAW_COLUMNS, RAW_SCHEMA
from farebox.sinks.tables import append_table, replace_table
from farebox.sources.monthly import MonthlyScan

log = logging.getLogger(__name__)

DEFAULT_TAXI_TYPES = ("yellow", "green")


def empty_raw(spark: SparkSession) -> DataFrame:
    """No rows, all 16 typed raw columns."""
    return spark.createDataFrame([], RAW_SCHEMA)


def raw_trips(spark: SparkSession, scan: MonthlyScan, extracted_at: Moment) -> DataFrame:
    """Typed raw trips from a monthly scan; every source row is kept."""
    if scan.empty:
        return empty_raw(spark)
    stamp = ts_literal(extracted_at)
    parts = [
        coerce_raw(harmonise(df, taxi_type)).withColumn("extracted_at", stamp)
        for taxi_type, df in scan.parts
    ]
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out.select(*RAW_COLUMNS)


@dataclass
class IngestResult:
    written: bool
    mode: str
    read_files: list[str]
    skipped_files: list[tuple[str, str]]


def ingest_trips(
    spark: SparkSession,
    scan: MonthlyScan,
    raw_path: str,
    extracted_at: Moment | None = None,
    *,
    mode: str = "replace",
    write_when_empty: bool = False,
) -> IngestResult:
    """Write the run's raw trips, replacing (default) or appending to the table.

    When no file was read the existing table is left alone unless
    ``write_when_empty`` asks for an empty replacement.
    """
    if extracted_at is None:
        extracted_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if scan.empty and not write_when_empty:
        log.warning("no source file was read; raw table %s left unchanged", raw_path)
        return IngestResult(False, mode, scan.read_files, scan.skipped_files)
    rows = raw_trips(spark, scan, extracted_at)
    if mode == "append":
        append_table(rows, raw_path)
    elif mode == "replace":
        replace_table(rows, raw_path)
    else:
        raise ValueError(f"unknown ingest mode {mode!r}")
    return IngestResult(True, mode, scan.read_files, scan.skipped_files)
