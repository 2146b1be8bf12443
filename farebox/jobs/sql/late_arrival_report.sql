-- Raw rows per pickup day and extraction-lag bucket.
WITH lags AS (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date,
           date_diff('day', CAST(pickup_datetime AS DATE), CAST(extracted_at AS DATE)) AS lag_days
    FROM trip_extracts
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'
)
SELECT trip_date,
       CASE WHEN lag_days <= 3 THEN '0-3' WHEN lag_days <= 7 THEN '4-7' WHEN lag_days <= 30 THEN '8-30' ELSE '31+' END AS lag_bucket,
       COUNT(*) AS row_count, CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY 1, 2
