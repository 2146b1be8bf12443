"""The schema drift report of the landed tables, checked row by row."""

from __future__ import annotations

from farebox.jobs import sources
from farebox.operators.harmonise import FED_COLUMNS


def test_schema_drift_report(spark, sf001):
    rows = {(r.source, r.source_column, r.canonical_column): r.source_type
            for r in sources.schema_drift_report_job(spark, sf001).collect()}
    # Renamed and kept columns of the yellow files.
    assert rows[("yellow", "tpep_pickup_datetime", "pickup_datetime")] == "timestamp_ntz"
    assert rows[("yellow", "RatecodeID", "rate_code_id")] == "double"
    assert rows[("yellow", "VendorID", "vendor_id")] == "bigint"
    assert ("yellow", "airport_fee", None) in rows
    # Green has integer codes and no congestion surcharge.
    assert rows[("green", "RatecodeID", "rate_code_id")] == "bigint"
    assert rows[("green", None, "congestion_surcharge")] is None
    assert ("green", "ehail_fee", None) in rows
    # For-hire names differ in case, so only the pickup time maps.
    assert rows[("fhv", "pickup_datetime", "pickup_datetime")] == "string"
    assert ("fhv", "dropOff_datetime", None) in rows
    assert ("fhv", "PUlocationID", None) in rows
    fhv_missing = {c for (src, col, c) in rows if src == "fhv" and col is None}
    assert fhv_missing == set(FED_COLUMNS) - {"pickup_datetime"}
    for source, table in sources.LANDED_TABLES.items():
        physical = len(spark.read.parquet(f"{sf001}/{table}.parquet").columns)
        assert sum(1 for (s, col, _) in rows if s == source and col is not None) == physical
