-- The existing extracts plus one ingest run of January-June 2024.
SELECT * FROM trip_extracts
UNION ALL
SELECT * FROM ingested
