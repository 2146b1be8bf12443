"""Check the warehouse's tables as they stand, without rebuilding any.

    python -m farebox.plans.stored_checks s3://bucket/warehouse

Day-partitioned tables keep counts per day, so only days written since the last check are
read, whichever job wrote them.  Every result is appended to ``check_results``.
"""

from __future__ import annotations

import datetime as dt
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farebox import storage
from farebox.functions.datetimes import Moment, ts_literal
from farebox.plans.refresh import SEEDS
from farebox.plans.trips import REPORT_BUILDERS, TripWarehouse, current_warehouse
from farebox.quality import suites
from farebox.quality.checks import run_checks, with_table_name
from farebox.quality.incremental import check_incrementally
from farebox.schema import PLAYER_STATS_SCHEMA
from farebox.sinks.tables import append_table


def check_stored_tables(spark: SparkSession, wh: TripWarehouse, run_time: Moment | None = None) -> DataFrame:
    """``table_name, check_name, column_name, violations, passed`` of all declared checks."""
    results = {
        name: run_checks(storage.read_parquet_or_empty(spark, wh.seed_path(name), schema), checks())
        for name, (schema, checks) in SEEDS.items()
    }
    results["staged_trips"] = check_incrementally(spark, wh.staged, suites.staging_checks())
    for name, (_, _, checks) in REPORT_BUILDERS.items():
        results[name] = check_incrementally(spark, wh.report(name), checks())
    players = storage.read_parquet_or_empty(spark, wh.player_stats_path, PLAYER_STATS_SCHEMA)
    results["player_stats"] = run_checks(players, suites.player_stats_checks())
    found = reduce(DataFrame.unionByName, (with_table_name(df, name) for name, df in results.items()))
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    append_table(found.select(ts_literal(run_time).alias("run_at"), "*"), wh.check_results_path)
    return found


if __name__ == "__main__":
    session = SparkSession.builder.appName("farebox-checks").getOrCreate()
    table = check_stored_tables(session, current_warehouse(session, sys.argv[1]))
    table.show(100, truncate=False)
    sys.exit(table.where("not passed").count() > 0)
