-- Tipping by payment method and taxi type over the staged trips.
SELECT payment_type_name, taxi_type, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       COUNT(tip_amount) AS tip_known_trips,
       SUM(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount > 0)
         / SUM(fare_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount > 0) AS tip_fare_ratio
FROM staged GROUP BY 1, 2
