-- Trips per landed file whose total differs from the sum of their charges.
-- ehail_fee is NULL throughout and adds nothing.
WITH t AS (
    SELECT source_file,
           CASE WHEN NOT isnan(total_amount) THEN CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(29, 15)) END AS total,
           COALESCE(CASE WHEN NOT isnan(fare_amount) THEN CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(extra) THEN CAST(CAST(extra AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(mta_tax) THEN CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(tip_amount) THEN CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(tolls_amount) THEN CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(improvement_surcharge) THEN CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(congestion_surcharge) THEN CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(airport_fee) THEN CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(29, 15)) END, 0) AS charges
    FROM yellow_tripdata
    UNION ALL
    SELECT source_file,
           CASE WHEN NOT isnan(total_amount) THEN CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(29, 15)) END AS total,
           COALESCE(CASE WHEN NOT isnan(fare_amount) THEN CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(extra) THEN CAST(CAST(extra AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(mta_tax) THEN CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(tip_amount) THEN CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(tolls_amount) THEN CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(29, 15)) END, 0)
           + COALESCE(CASE WHEN NOT isnan(improvement_surcharge) THEN CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(29, 15)) END, 0) AS charges
    FROM green_tripdata
)
SELECT source_file, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE total IS NULL) AS no_total,
       COUNT(*) FILTER (WHERE ABS(total - charges) < 0.005) AS matching,
       COUNT(*) FILTER (WHERE total - charges >= 0.005) AS overcharged,
       COUNT(*) FILTER (WHERE total - charges <= -0.005) AS undercharged,
       COALESCE(CAST(SUM(total - charges) FILTER (WHERE ABS(total - charges) >= 0.005) AS DOUBLE), 0) AS net_difference
FROM t GROUP BY source_file
