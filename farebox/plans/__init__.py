"""End-to-end jobs composed from operators and sinks: ingest, stage, report,
refresh, backfill and full rebuild."""
