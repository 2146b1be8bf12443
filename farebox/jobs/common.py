"""Shared inputs of the ready-made jobs.

Every job takes ``(spark, data_dir)``: ``data_dir`` is a folder holding the
landed tables as ``<name>.parquet``.  Jobs that write tables do so under a
fresh workspace in the session's shared checkpoint folder and return what
they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.enrich import Lookups
from farebox.operators.staging import stage_trips
from farebox.sources.seeds import load_payment_types, load_rate_codes, load_taxi_zones
from farebox.sources.tables import read_trip_extracts

# The span the reports cover by default: January through June 2024.
SPAN_START = dt.datetime(2024, 1, 1)
SPAN_END = dt.datetime(2024, 7, 1)


def lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """The three code lookups of a data folder, loaded strictly."""
    return Lookups(
        payments=load_payment_types(spark, data_dir),
        rate_codes=load_rate_codes(spark, data_dir),
        zones=load_taxi_zones(spark, data_dir),
    )


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip extracts of a data folder with canonical types."""
    return read_trip_extracts(spark, data_dir)


def staged(
    spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END
) -> DataFrame:
    """Staged trips of ``[start, end)`` computed from the raw extracts."""
    return stage_trips(raw(spark, data_dir), lookups(spark, data_dir), start, end)
