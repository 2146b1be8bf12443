-- Row counts of the raw, staged and report tables.
SELECT 'raw' AS table_name, (SELECT COUNT(*) FROM trip_extracts) AS row_count
UNION ALL SELECT 'staged', (SELECT COUNT(*) FROM staged)
UNION ALL SELECT 'trips_report', (SELECT COUNT(*) FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE), taxi_type, payment_type_name FROM staged))
UNION ALL SELECT 'borough_report', (SELECT COUNT(*) FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE), COALESCE(pickup_borough, 'Unknown'), COALESCE(dropoff_borough, 'Unknown'), taxi_type FROM staged))
UNION ALL SELECT 'rate_code_report', (SELECT COUNT(*) FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE), taxi_type, COALESCE(rate_code_name, 'unknown') FROM staged))
