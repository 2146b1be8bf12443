-- Exact daily fare and tip sums and means over raw trips with a pickup.
WITH g AS (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date, COUNT(*) AS n_rows,
           SUM(CAST(ROUND(fare_amount * 100) AS BIGINT)) AS s_fare, COUNT(fare_amount) AS n_fare,
           SUM(CAST(ROUND(tip_amount * 100) AS BIGINT)) AS s_tip, COUNT(tip_amount) AS n_tip
    FROM trip_extracts WHERE pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT trip_date, n_rows, s_fare / 100.0 AS fare_sum, s_tip / 100.0 AS tip_sum,
       CASE WHEN n_fare > 0 THEN SIGN(s_fare) * ((2 * ABS(s_fare) + n_fare) // (2 * n_fare)) / 100.0 END AS fare_mean,
       CASE WHEN n_tip > 0 THEN SIGN(s_tip) * ((2 * ABS(s_tip) + n_tip) // (2 * n_tip)) / 100.0 END AS tip_mean
FROM g
