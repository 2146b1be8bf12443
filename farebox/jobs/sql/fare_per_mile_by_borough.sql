-- Fare per mile by pickup day and borough over staged trips of at least half a mile.
SELECT CAST(pickup_datetime AS DATE) AS trip_date, COALESCE(pickup_borough, 'Unknown') AS pickup_borough,
       COUNT(*) AS trip_count, SUM(fare_amount) / SUM(trip_distance) AS fare_per_mile
FROM staged
WHERE trip_distance >= 0.5 AND fare_amount IS NOT NULL
GROUP BY 1, 2
