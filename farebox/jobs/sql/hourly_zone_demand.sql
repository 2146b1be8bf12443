-- Trips per pickup zone and hour of day over the staged trips.
WITH g AS (
    SELECT pu_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
           MAX(pickup_zone) AS pickup_zone, COUNT(*) AS trip_count,
           COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS days_active,
           SUM(CAST(ROUND(trip_duration_minutes * 100) AS BIGINT)) AS s_dur,
           COUNT(trip_duration_minutes) AS n_dur
    FROM staged GROUP BY 1, 2
)
SELECT pu_location_id, pickup_zone, hour, trip_count, days_active,
       CASE WHEN n_dur > 0 THEN SIGN(s_dur) * ((2 * ABS(s_dur) + n_dur) // (2 * n_dur)) / 100.0 END AS avg_duration_minutes
FROM g
