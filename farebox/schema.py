"""Canonical table schemas and the column lists the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

# Raw trips: one row per source row, in this column order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", TS),
        T.StructField("dropoff_datetime", TS),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pu_location_id", T.LongType()),
        T.StructField("do_location_id", T.LongType()),
        T.StructField("rate_code_id", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("extracted_at", TS),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns that hold integer codes or counts, and those that hold amounts.
RAW_LONG_COLUMNS = [
    "passenger_count",
    "payment_type",
    "pu_location_id",
    "do_location_id",
    "rate_code_id",
    "vendor_id",
]
RAW_DOUBLE_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
]

# Staging keeps one row per trip identified by these five columns.  NULLs
# compare equal and the taxi type is deliberately not part of the key.
DEDUP_KEY = [
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
]

# The declared primary key of staged trips (no dropoff, no taxi type).
STAGED_DECLARED_KEY = ["pickup_datetime", "pu_location_id", "do_location_id", "fare_amount"]

STAGED_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name not in ("payment_type", "extracted_at")]
    + [
        T.StructField("payment_type_name", T.StringType()),
        T.StructField("rate_code_name", T.StringType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("pickup_service_zone", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("dropoff_service_zone", T.StringType()),
        T.StructField("trip_duration_minutes", T.DoubleType()),
    ]
)
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

TRIPS_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("payment_type_name", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("total_tip", T.DoubleType()),
        T.StructField("total_tolls", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_tip", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_duration_minutes", T.DoubleType()),
        T.StructField("avg_passengers", T.DoubleType()),
    ]
)

BOROUGH_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_duration_minutes", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

RATE_CODE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("rate_code_name", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_tip", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.LongType()),
        T.StructField("payment_type_name", T.StringType()),
    ]
)
RATE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("rate_code_id", T.LongType()),
        T.StructField("rate_code_name", T.StringType()),
    ]
)
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("joined", TS),
        T.StructField("last_online", TS),
        T.StructField("fetched_at", TS),
        T.StructField("bio", T.StringType()),
    ]
)

PLAYER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("player_count", T.LongType()),
    ]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def with_partition(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """Return ``schema`` with a trailing partition column unless it already has one."""
    if name in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])
