"""Map drifting source schemas onto the canonical raw trip columns.

Monthly files of one taxi type change over the years: columns are renamed,
padded with spaces, stored as double in one year and integer in the next, or
dropped.  The mapping is decided per file schema on the driver (it only looks
at column names), and the data itself moves through plain ``select``s, so a
scan of thousands of files stays one narrow stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.coerce import to_double, to_long, to_utc_timestamp_ntz
from farebox.schema import RAW_COLUMNS, RAW_DOUBLE_COLUMNS, RAW_LONG_COLUMNS, RAW_SCHEMA

# Candidate source names for the two times, in order of preference.
PICKUP_CANDIDATES = ["pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime"]
DROPOFF_CANDIDATES = ["dropoff_datetime", "tpep_dropoff_datetime", "lpep_dropoff_datetime"]

# Source column -> canonical raw column, for the columns copied by name.
SOURCE_TO_RAW = [
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("trip_distance", "trip_distance"),
    ("passenger_count", "passenger_count"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("total_amount", "total_amount"),
    ("PULocationID", "pu_location_id"),
    ("DOLocationID", "do_location_id"),
    ("RatecodeID", "rate_code_id"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("VendorID", "vendor_id"),
]

# Canonical columns a source file can feed (taxi type and run time are added).
FED_COLUMNS = [c for c in RAW_COLUMNS if c not in ("taxi_type", "extracted_at")]


@dataclass(frozen=True)
class ColumnPlan:
    """Which physical source column feeds each canonical column."""

    feeds: dict[str, str]  # canonical column -> physical source column

    def canonical_for(self, physical: str) -> str | None:
        for canonical, src in self.feeds.items():
            if src == physical:
                return canonical
        return None


def plan_columns(columns: list[str]) -> ColumnPlan:
    """Decide the mapping from a file's column names alone.

    Names are trimmed and matched case-sensitively.  The first physical column
    with a given trimmed name wins.
    """
    by_name: dict[str, str] = {}
    for physical in columns:
        by_name.setdefault(physical.strip(), physical)
    feeds: dict[str, str] = {}
    for canonical, candidates in (
        ("pickup_datetime", PICKUP_CANDIDATES),
        ("dropoff_datetime", DROPOFF_CANDIDATES),
    ):
        for name in candidates:
            if name in by_name:
                feeds[canonical] = by_name[name]
                break
    for src, dst in SOURCE_TO_RAW:
        if src in by_name:
            feeds[dst] = by_name[src]
        elif dst in by_name and dst not in feeds:
            # A column already carrying its canonical name is kept when the
            # mapped source name is absent.
            feeds[dst] = by_name[dst]
    return ColumnPlan(feeds)


def harmonise(df: DataFrame, taxi_type: str) -> DataFrame:
    """Canonical columns (without ``extracted_at``) with source values unchanged.

    Absent columns are NULL; other source columns are dropped.  Types are the
    source's own, so this is the step before coercion.
    """
    plan = plan_columns(df.columns)
    out = []
    for canonical in RAW_COLUMNS:
        if canonical == "extracted_at":
            continue
        if canonical == "taxi_type":
            out.append(F.lit(taxi_type).alias("taxi_type"))
        elif canonical in plan.feeds:
            out.append(F.col(f"`{plan.feeds[canonical]}`").alias(canonical))
        else:
            out.append(F.lit(None).cast(RAW_SCHEMA[canonical].dataType).alias(canonical))
    return df.select(*out)


def coerce_raw(harmonised: DataFrame) -> DataFrame:
    """Coerce harmonised columns to the canonical raw types.

    Whole numbers become bigint and anything else NULL; NaN and junk amounts
    become NULL; times become UTC TIMESTAMP_NTZ with unparseable values NULL.
    """
    types = {f.name: f.dataType for f in harmonised.schema.fields}
    out = []
    for canonical in RAW_COLUMNS:
        if canonical not in types:
            continue
        source_type = types[canonical]
        if canonical in ("pickup_datetime", "dropoff_datetime"):
            expr = to_utc_timestamp_ntz(canonical, source_type)
        elif canonical in RAW_LONG_COLUMNS:
            expr = to_long(canonical, source_type)
        elif canonical in RAW_DOUBLE_COLUMNS:
            expr = to_double(canonical, source_type)
        elif canonical == "extracted_at":
            expr = to_utc_timestamp_ntz(canonical, source_type)
        else:
            expr = F.col(canonical).cast(RAW_SCHEMA[canonical].dataType)
        out.append(expr.alias(canonical))
    return harmonised.select(*out)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates; absent columns are NULL.

    Numeric columns that disagree across inputs are widened to double.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    seen: dict[str, list[T.DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            seen.setdefault(f.name, []).append(f.dataType)
    widened = {}
    for name, kinds in seen.items():
        if len({k.simpleString() for k in kinds}) > 1 and all(isinstance(k, numeric) for k in kinds):
            widened[name] = T.DoubleType()
    aligned = [
        df.select(
            *[
                (F.col(f"`{c}`").cast(widened[c]) if c in widened else F.col(f"`{c}`")).alias(c)
                for c in df.columns
            ]
        )
        for df in frames
    ]
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding spaces from column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def schema_drift(source: str, schema: T.StructType) -> list[tuple[str, str | None, str | None, str | None]]:
    """Rows ``(source, source_column, source_type, canonical_column)`` describing
    how one source schema maps onto the canonical raw columns.

    This inspects a schema (metadata), not data, so it runs on the driver.
    """
    plan = plan_columns(schema.fieldNames())
    rows = []
    for f in schema.fields:
        rows.append((source, f.name, f.dataType.simpleString(), plan.canonical_for(f.name)))
    for canonical in FED_COLUMNS:
        if canonical not in plan.feeds:
            rows.append((source, None, None, canonical))
    return rows
