-- Expected monthly files per type with their landed row counts.
WITH expected AS (
    SELECT t.taxi_type, t.taxi_type || '_tripdata_2024-0' || m.m || '.parquet' AS file_name
    FROM (VALUES ('yellow'), ('green'), ('fhv')) t(taxi_type), (VALUES (1), (2), (3), (4), (5), (6)) m(m)
), counts AS (
    SELECT 'yellow' AS taxi_type, source_file, COUNT(*) AS n FROM yellow_tripdata GROUP BY 2
    UNION ALL SELECT 'green', source_file, COUNT(*) FROM green_tripdata GROUP BY 2
    UNION ALL SELECT 'fhv', source_file, COUNT(*) FROM fhv_tripdata GROUP BY 2
)
SELECT e.taxi_type, e.file_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count, COALESCE(c.n, 0) > 0 AS present
FROM expected e LEFT JOIN counts c ON c.taxi_type = e.taxi_type AND c.source_file = e.file_name
