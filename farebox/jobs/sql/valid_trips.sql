-- Raw trips that pass the staging validity rules.
SELECT * FROM trip_extracts
WHERE fare_amount >= 0 AND trip_distance >= 0 AND total_amount >= 0
  AND dropoff_datetime >= pickup_datetime
  AND (tip_amount IS NULL OR tip_amount >= 0)
