-- Rate code report over the staged trips; NULL names are grouped as 'unknown'.
WITH g AS (
    SELECT
        CAST(pickup_datetime AS DATE) AS trip_date,
        taxi_type,
        COALESCE(rate_code_name, 'unknown') AS rate_code_name,
        COUNT(*) AS trip_count,
        SUM(CAST(ROUND(fare_amount * 100) AS BIGINT)) AS s_fare, COUNT(fare_amount) AS n_fare,
        SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(35, 15))) AS s_dist, COUNT(trip_distance) AS n_dist,
        SUM(CAST(ROUND(tip_amount * 100) AS BIGINT)) AS s_tip, COUNT(tip_amount) AS n_tip,
        SUM(CAST(ROUND(total_amount * 100) AS BIGINT)) AS s_total
    FROM staged
    GROUP BY 1, 2, 3
)
SELECT
    trip_date, taxi_type, rate_code_name, trip_count,
    CASE WHEN n_fare > 0 THEN SIGN(s_fare) * ((2 * ABS(s_fare) + n_fare) // (2 * n_fare)) / 100.0 END AS avg_fare,
    CASE WHEN n_dist > 0 THEN SIGN(s_dist) * ((CAST(FLOOR(ABS(s_dist) * 200) AS BIGINT) + n_dist) // (2 * n_dist)) / 100.0 END AS avg_distance,
    CASE WHEN n_tip > 0 THEN SIGN(s_tip) * ((2 * ABS(s_tip) + n_tip) // (2 * n_tip)) / 100.0 END AS avg_tip,
    s_total / 100.0 AS total_revenue
FROM g
