-- Origin-destination flows by taxi type over the staged trips.
WITH g AS (
    SELECT pu_location_id, do_location_id, taxi_type, COUNT(*) AS trip_count,
           SUM(CAST(ROUND(total_amount * 100) AS BIGINT)) AS s_total,
           SUM(CAST(ROUND(trip_distance * 100) AS BIGINT)) AS s_dist, COUNT(trip_distance) AS n_dist
    FROM staged GROUP BY 1, 2, 3
)
SELECT pu_location_id, do_location_id, taxi_type, trip_count, s_total / 100.0 AS total_revenue,
       CASE WHEN n_dist > 0 THEN SIGN(s_dist) * ((2 * ABS(s_dist) + n_dist) // (2 * n_dist)) / 100.0 END AS avg_distance
FROM g
