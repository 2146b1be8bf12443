"""farebox: incremental batch analytics for taxi trips and player profiles on Spark.

The library is a set of DataFrame-to-DataFrame functions plus a few sources and
sinks.  Everything is declared with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scans and picks the join and
aggregation strategies; no stage runs row-at-a-time Python on trip data.

Subpackages
-----------
functions   column expressions (coercion, exact money means, durations, months)
sources     readers for landed monthly files, lookup seeds and stored tables
operators   filters, dedup, lookups, reports, audits, sketches, graphs, models
quality     declarative data-quality checks evaluated in one pass per table
sinks       whole-table replace/append and time or date window replacement
plans       end-to-end jobs: ingest, stage, report, refresh, backfill
streaming   Structured Streaming versions of staging and reporting
jobs        ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
