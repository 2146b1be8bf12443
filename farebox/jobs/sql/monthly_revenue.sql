-- Monthly trips and revenue by taxi type over the staged trips.
WITH g AS (
    SELECT date_trunc('month', CAST(pickup_datetime AS DATE))::DATE AS month_start, taxi_type,
           COUNT(*) AS trip_count,
           SUM(CAST(ROUND(total_amount * 100) AS BIGINT)) AS s_total,
           SUM(CAST(ROUND(tip_amount * 100) AS BIGINT)) AS s_tip,
           SUM(CAST(ROUND(fare_amount * 100) AS BIGINT)) AS s_fare, COUNT(fare_amount) AS n_fare
    FROM staged GROUP BY 1, 2
)
SELECT month_start, taxi_type, trip_count, s_total / 100.0 AS total_revenue, s_tip / 100.0 AS total_tip,
       CASE WHEN n_fare > 0 THEN SIGN(s_fare) * ((2 * ABS(s_fare) + n_fare) // (2 * n_fare)) / 100.0 END AS avg_fare
FROM g
