-- Trips and revenue of each pickup month from the rows extracted before each closing day.
WITH closes AS (
    SELECT CAST(month AS DATE) AS pickup_month, CAST(k AS INTEGER) AS months_after,
           CAST(month + to_months(CAST(k AS INTEGER) + 1) AS DATE) AS close_date
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) m(month), range(4) r(k)
),
known AS (
    SELECT c.pickup_month, c.months_after, t.total_amount
    FROM closes c JOIN trip_extracts t
      ON date_trunc('month', t.pickup_datetime) = c.pickup_month AND t.extracted_at < c.close_date
    WHERE fare_amount >= 0 AND trip_distance >= 0 AND total_amount >= 0
      AND dropoff_datetime >= pickup_datetime AND (tip_amount IS NULL OR tip_amount >= 0)
    QUALIFY row_number() OVER (
        PARTITION BY c.pickup_month, c.months_after,
                     pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
        ORDER BY extracted_at DESC, taxi_type ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
                 payment_type ASC NULLS LAST, tip_amount ASC NULLS LAST,
                 tolls_amount ASC NULLS LAST, total_amount ASC NULLS LAST,
                 rate_code_id ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
                 vendor_id ASC NULLS LAST) = 1
)
SELECT c.pickup_month, c.months_after, c.close_date, count(k.total_amount) AS trip_count,
       CAST(coalesce(sum(CAST(k.total_amount AS DECIMAL(28, 10))), 0) AS DOUBLE) AS total_revenue
FROM closes c LEFT JOIN known k USING (pickup_month, months_after)
GROUP BY ALL
