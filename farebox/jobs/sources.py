"""Ingestion jobs over the landed monthly source tables.

Landed tables hold one row per source row, with ``source_file`` naming the
monthly file it came from (``yellow_tripdata``, ``green_tripdata``,
``fhv_tripdata``).  A run selects its files by name, harmonises each source's
columns onto the raw schema, coerces types and writes the raw table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import storage
from farebox.functions.coerce import to_double, to_long, to_utc_timestamp_ntz
from farebox.functions.datetimes import month_manifest, ts_literal
from farebox.jobs import common
from farebox.operators.audits import charge_breakdown
from farebox.operators.harmonise import harmonise, schema_drift, trim_column_names, union_by_name
from farebox.plans.ingest import DEFAULT_TAXI_TYPES, ingest_trips
from farebox.schema import RAW_SCHEMA
from farebox.sinks.tables import append_table, replace_table
from farebox.sources.monthly import scan_landed_tables
from farebox.sources.tables import read_table

INGEST_START = dt.date(2024, 1, 1)
INGEST_END = dt.date(2024, 6, 30)
RUN_TIME = dt.datetime(2024, 7, 2)
LANDED_TABLES = {"yellow": "yellow_tripdata", "green": "green_tripdata", "fhv": "fhv_tripdata"}


def landed(spark: SparkSession, data_dir: str, taxi_types=DEFAULT_TAXI_TYPES) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, LANDED_TABLES[t]) for t in taxi_types}


def harmonise_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green rows on the canonical columns, values not yet coerced
    (numbers as double, NaN kept)."""
    parts = []
    for taxi_type, df in landed(spark, data_dir).items():
        h = harmonise(df, taxi_type)
        parts.append(h.select(*[
            F.col(f.name).cast("double").alias(f.name)
            if isinstance(f.dataType, T.NumericType) else F.col(f.name)
            for f in h.schema.fields
        ]))
    return union_by_name(parts)


#: Columns of the yellow and green files together.
UNION_COLUMNS = """
VendorID tpep_pickup_datetime tpep_dropoff_datetime lpep_pickup_datetime lpep_dropoff_datetime
passenger_count trip_distance RatecodeID store_and_fwd_flag PULocationID DOLocationID payment_type
fare_amount extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge total_amount
congestion_surcharge airport_fee trip_type source_file
""".split()


def union_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green rows concatenated by trimmed column name."""
    frames = [trim_column_names(df) for df in landed(spark, data_dir).values()]
    return union_by_name(frames).select(*UNION_COLUMNS)


def coerce_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire text times parsed to UTC; unparseable values become NULL."""
    fhv = read_table(spark, data_dir, "fhv_tripdata")
    types = dict((f.name, f.dataType) for f in fhv.schema.fields)
    return fhv.select(
        "source_file",
        to_utc_timestamp_ntz("pickup_datetime", types["pickup_datetime"]).alias("pickup_datetime"),
        to_utc_timestamp_ntz("dropOff_datetime", types["dropOff_datetime"]).alias("dropoff_datetime"),
    )


def coerce_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and count columns of yellow then for-hire rows as nullable bigint."""
    yellow = read_table(spark, data_dir, "yellow_tripdata")
    fhv = read_table(spark, data_dir, "fhv_tripdata")
    yt = dict((f.name, f.dataType) for f in yellow.schema.fields)
    ft = dict((f.name, f.dataType) for f in fhv.schema.fields)
    y = yellow.select(
        "source_file",
        to_long("passenger_count", yt["passenger_count"]).alias("passenger_count"),
        to_long("RatecodeID", yt["RatecodeID"]).alias("rate_code_id"),
        to_long("PULocationID", yt["PULocationID"]).alias("pu_location_id"),
        to_long("DOLocationID", yt["DOLocationID"]).alias("do_location_id"),
    )
    f = fhv.select(
        "source_file",
        F.lit(None).cast("long").alias("passenger_count"),
        F.lit(None).cast("long").alias("rate_code_id"),
        to_long("PUlocationID", ft["PUlocationID"]).alias("pu_location_id"),
        to_long("DOlocationID", ft["DOlocationID"]).alias("do_location_id"),
    )
    return y.unionByName(f)


def coerce_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green distance and money columns as doubles, NaN and junk as NULL."""
    green = read_table(spark, data_dir, "green_tripdata")
    gt = dict((f.name, f.dataType) for f in green.schema.fields)
    cols = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
    return green.select("source_file", *[to_double(c, gt[c]).alias(c) for c in cols])


def _ingest_into(spark, data_dir, raw_path, start, end, mode="replace", write_when_empty=False):
    scan = scan_landed_tables(landed(spark, data_dir), DEFAULT_TAXI_TYPES, start, end)
    return ingest_trips(spark, scan, raw_path, RUN_TIME, mode=mode, write_when_empty=write_when_empty)


def ingest_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest January-June 2024 yellow and green files into a raw table,
    replacing it, and read it back."""
    raw_path = f"{storage.new_workspace(spark, 'ingest')}/raw_trips"
    _ingest_into(spark, data_dir, raw_path, INGEST_START, INGEST_END)
    return storage.read_parquet_or_empty(spark, raw_path, RAW_SCHEMA)


def ingest_nothing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges with no files (one in the future, one with start after end):
    the raw table stays empty with its 16 typed columns."""
    raw_path = f"{storage.new_workspace(spark, 'ingest-nothing')}/raw_trips"
    for start, end in [(dt.date(2025, 3, 1), dt.date(2025, 4, 30)), (dt.date(2024, 5, 1), dt.date(2024, 2, 1))]:
        _ingest_into(spark, data_dir, raw_path, start, end)
    return storage.read_parquet_or_empty(spark, raw_path, RAW_SCHEMA)


def ingest_trips_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the existing extracts, append one ingest run, read back."""
    raw_path = f"{storage.new_workspace(spark, 'ingest-append')}/raw_trips"
    replace_table(common.raw(spark, data_dir), raw_path)
    _ingest_into(spark, data_dir, raw_path, INGEST_START, INGEST_END, mode="append")
    return storage.read_parquet_or_empty(spark, raw_path, RAW_SCHEMA)


def append_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts of early runs, append the later runs, read back."""
    path = f"{storage.new_workspace(spark, 'append')}/raw_trips"
    raw = common.raw(spark, data_dir)
    cutoff = ts_literal(dt.datetime(2024, 4, 1))
    replace_table(raw.where(F.col("extracted_at") < cutoff), path)
    append_table(raw.where(F.col("extracted_at") >= cutoff), path)
    return storage.read_parquet_or_empty(spark, path, RAW_SCHEMA)


def source_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly files per type, with their landed row counts."""
    types = ["yellow", "green", "fhv"]
    expected = spark.createDataFrame(
        month_manifest(types, INGEST_START, INGEST_END), "taxi_type string, file_name string"
    )
    counts = None
    for t in types:
        c = read_table(spark, data_dir, LANDED_TABLES[t]).groupBy(
            F.col("source_file").alias("file_name")
        ).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("taxi_type"), "*")
        counts = c if counts is None else counts.unionByName(c)
    joined = expected.join(counts, ["taxi_type", "file_name"], "left")
    return joined.select(
        "taxi_type", "file_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("row_count") > 0, F.lit(False)).alias("present"),
    )


def schema_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each landed table's physical columns map onto the raw columns."""
    rows = []
    for source, table in LANDED_TABLES.items():
        schema = read_table(spark, data_dir, table).schema
        rows += schema_drift(source, schema)
    return spark.createDataFrame(
        rows, "source string, source_column string, source_type string, canonical_column string"
    )


def fhv_base_daily_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily for-hire trips per dispatching base, and those shared with an
    affiliated base."""
    fhv = read_table(spark, data_dir, "fhv_tripdata")
    pickup = to_utc_timestamp_ntz("pickup_datetime", fhv.schema["pickup_datetime"].dataType)
    shared = F.col("Affiliated_base_number").isNotNull() & ~F.col("Affiliated_base_number").eqNullSafe(
        F.col("dispatching_base_num"))
    return (
        fhv.select(pickup.alias("pickup"), "dispatching_base_num", "Affiliated_base_number")
        .where(F.col("pickup").isNotNull())
        .groupBy(F.to_date("pickup").alias("trip_date"), "dispatching_base_num")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_if(shared).alias("shared_trips"))
    )


def charge_breakdown_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per landed yellow or green file whose total differs from the sum of their charges."""
    tables = landed(spark, data_dir)
    return charge_breakdown(tables["yellow"]).unionByName(charge_breakdown(tables["green"]))
