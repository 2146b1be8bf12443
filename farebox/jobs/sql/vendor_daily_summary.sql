-- Daily trips, revenue and data gaps per vendor over the staged trips.
SELECT CAST(pickup_datetime AS DATE) AS trip_date, vendor_id, COUNT(*) AS trip_count,
       SUM(CAST(ROUND(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_trips,
       COUNT(*) FILTER (WHERE pickup_zone IS NULL OR dropoff_zone IS NULL) AS unmatched_zone_trips
FROM staged GROUP BY 1, 2
