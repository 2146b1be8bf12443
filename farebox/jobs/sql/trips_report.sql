-- Daily trips report over the staged trips.  Sums and means work on integer
-- hundredths; a mean is S / n rounded half away from zero.
WITH g AS (
    SELECT
        CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name,
        COUNT(*) AS trip_count,
        CAST(SUM(passenger_count) AS BIGINT) AS total_passengers,
        SUM(CAST(ROUND(fare_amount * 100) AS BIGINT)) AS s_fare, COUNT(fare_amount) AS n_fare,
        SUM(CAST(ROUND(tip_amount * 100) AS BIGINT)) AS s_tip, COUNT(tip_amount) AS n_tip,
        SUM(CAST(ROUND(tolls_amount * 100) AS BIGINT)) AS s_tolls,
        SUM(CAST(ROUND(total_amount * 100) AS BIGINT)) AS s_total,
        SUM(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(35, 15))) AS s_dist, COUNT(trip_distance) AS n_dist,
        SUM(CAST(ROUND(trip_duration_minutes * 100) AS BIGINT)) AS s_dur,
        COUNT(trip_duration_minutes) AS n_dur,
        SUM(passenger_count * 100) AS s_pass, COUNT(passenger_count) AS n_pass
    FROM staged
    GROUP BY 1, 2, 3
)
SELECT
    trip_date, taxi_type, payment_type_name, trip_count, total_passengers,
    s_fare / 100.0 AS total_fare,
    s_tip / 100.0 AS total_tip,
    s_tolls / 100.0 AS total_tolls,
    s_total / 100.0 AS total_revenue,
    CASE WHEN n_fare > 0 THEN SIGN(s_fare) * ((2 * ABS(s_fare) + n_fare) // (2 * n_fare)) / 100.0 END AS avg_fare,
    CASE WHEN n_tip > 0 THEN SIGN(s_tip) * ((2 * ABS(s_tip) + n_tip) // (2 * n_tip)) / 100.0 END AS avg_tip,
    CASE WHEN n_dist > 0 THEN SIGN(s_dist) * ((CAST(FLOOR(ABS(s_dist) * 200) AS BIGINT) + n_dist) // (2 * n_dist)) / 100.0 END AS avg_distance,
    CASE WHEN n_dur > 0 THEN SIGN(s_dur) * ((2 * ABS(s_dur) + n_dur) // (2 * n_dur)) / 100.0 END AS avg_duration_minutes,
    CASE WHEN n_pass > 0 THEN SIGN(s_pass) * ((2 * ABS(s_pass) + n_pass) // (2 * n_pass)) / 100.0 END AS avg_passengers
FROM g
