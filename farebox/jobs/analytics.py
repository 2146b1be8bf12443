"""Audit, sketch and zone-graph jobs over the raw and staged trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.datetimes import months_between_inclusive
from farebox.jobs import common
from farebox.operators import audits, fleet, graph, sketches
from farebox.sinks.tables import replace_table
from farebox.sources.seeds import load_taxi_zones

# Zones that form the flow graph: the lookup's real zone ids.
FIRST_ZONE, LAST_ZONE = 1, 265
# Two zones are linked when their two-way trips reach this share of all trips.
LINK_SHARE = 0.0005


def rejected_trips_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips staging rejects for the span, with the first broken rule,
    written to a quarantine table and read back."""
    path = f"{storage.new_workspace(spark, 'quarantine')}/rejected_trips"
    rejected = audits.rejected_trips(common.raw(spark, data_dir), common.SPAN_START, common.SPAN_END)
    replace_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def rejection_reason_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw trips per extraction date and first broken rule."""
    rejected = audits.rejected_trips(common.raw(spark, data_dir), common.SPAN_START, common.SPAN_END)
    return audits.rejection_counts(rejected)


def duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day: raw rows, distinct trip keys, exact repeats and keys seen as both yellow and green."""
    return audits.duplicate_audit(common.raw(spark, data_dir))


def correction_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose later extraction changed the tip or total, with old and new values."""
    return audits.correction_audit(common.raw(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per pickup day and extraction-lag bucket, to size backfill windows."""
    return audits.late_arrival_report(common.raw(spark, data_dir), common.SPAN_START, common.SPAN_END)


def extraction_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction run: rows, trip keys new or seen before, corrections and rejections."""
    return audits.extraction_run_summary(common.raw(spark, data_dir), common.SPAN_START, common.SPAN_END)


def month_close_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue of each pickup month as known at its end and one, two and three months later."""
    months = [dt.date(year, month, 1) for year, month in months_between_inclusive(common.SPAN_START, dt.date(2024, 6, 1))]
    return audits.month_closes(common.raw(spark, data_dir), months, steps=4)


def fleet_peak_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips under way at once per day and taxi type, and since when."""
    return fleet.peak_usage(common.staged(spark, data_dir))


def next_pickup_wait_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median wait from a dropoff to the zone's next pickup, by hour of the day."""
    return fleet.next_pickup_waits(common.staged(spark, data_dir))


def approx_fare_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily fare median, 90th and 99th percentile per taxi type."""
    return sketches.fare_quantiles(common.staged(spark, data_dir))


def approx_distinct_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and an estimate of distinct trip keys per pickup day, without deduplicating."""
    return sketches.approx_distinct_trips(common.raw(spark, data_dir))


def approx_heavy_zone_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs holding a large share of all raw trips, with their counts."""
    return sketches.heavy_zone_pairs(common.raw(spark, data_dir))


def _zone_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = load_taxi_zones(spark, data_dir)
    return zones.where(F.col("location_id").between(FIRST_ZONE, LAST_ZONE)).select("location_id")


def zone_flow_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the graph of staged trips between them."""
    nodes = _zone_nodes(spark, data_dir)
    edges = graph.zone_edges(common.staged(spark, data_dir), nodes).checkpoint()
    return graph.pagerank(nodes, edges)


def zone_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped into components linked by busy two-way routes."""
    nodes = _zone_nodes(spark, data_dir)
    edges = graph.zone_edges(common.staged(spark, data_dir), nodes).checkpoint()
    total = edges.agg(F.sum("w")).first()[0] or 0
    pairs = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= F.lit(LINK_SHARE * total))
    )
    return graph.connected_components(nodes, pairs)
