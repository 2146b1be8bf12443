"""Readers for the stored tables a job starts from.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers return lazy DataFrames, so later projections and filters are pruned
and pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.coerce import utc_wall_clock
from farebox.schema import PLAYER_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_timestamps(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Make the schema's TIMESTAMP_NTZ columns NTZ even if the files were read
    as instants (a session may turn NTZ inference off)."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        field = schema[c] if c in schema.fieldNames() else None
        if (
            field is not None
            and isinstance(field.dataType, T.TimestampNTZType)
            and types[c] == "timestamp"
        ):
            out.append(utc_wall_clock(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def read_trip_extracts(spark: SparkSession, data_dir: str, name: str = "trip_extracts") -> DataFrame:
    """Raw trips with the canonical 16 columns and types."""
    df = read_table(spark, data_dir, name)
    return conform_timestamps(df, RAW_SCHEMA).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    )


def read_player_profiles(spark: SparkSession, data_dir: str, name: str = "player_profiles") -> DataFrame:
    """Landed player profiles, with timestamps as UTC wall-clock time."""
    df = read_table(spark, data_dir, name)
    return conform_timestamps(df, PLAYER_SCHEMA)
