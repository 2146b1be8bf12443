-- Borough report over the staged trips; NULL boroughs are grouped as 'Unknown'.
WITH g AS (
    SELECT
        CAST(pickup_datetime AS DATE) AS trip_date,
        COALESCE(pickup_borough, 'Unknown') AS pickup_borough,
        COALESCE(dropoff_borough, 'Unknown') AS dropoff_borough,
        taxi_type,
        COUNT(*) AS trip_count,
        SUM(CAST(ROUND(fare_amount * 100) AS BIGINT)) AS s_fare, COUNT(fare_amount) AS n_fare,
        SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(35, 15))) AS s_dist, COUNT(trip_distance) AS n_dist,
        SUM(CAST(ROUND(trip_duration_minutes * 100) AS BIGINT)) AS s_dur,
        COUNT(trip_duration_minutes) AS n_dur,
        SUM(CAST(ROUND(total_amount * 100) AS BIGINT)) AS s_total
    FROM staged
    GROUP BY 1, 2, 3, 4
)
SELECT
    trip_date, pickup_borough, dropoff_borough, taxi_type, trip_count,
    CASE WHEN n_fare > 0 THEN SIGN(s_fare) * ((2 * ABS(s_fare) + n_fare) // (2 * n_fare)) / 100.0 END AS avg_fare,
    CASE WHEN n_dist > 0 THEN SIGN(s_dist) * ((CAST(FLOOR(ABS(s_dist) * 200) AS BIGINT) + n_dist) // (2 * n_dist)) / 100.0 END AS avg_distance,
    CASE WHEN n_dur > 0 THEN SIGN(s_dur) * ((2 * ABS(s_dur) + n_dur) // (2 * n_dur)) / 100.0 END AS avg_duration_minutes,
    s_total / 100.0 AS total_revenue
FROM g
