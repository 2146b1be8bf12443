-- Declared staged-trip keys held by more than one staged row.
SELECT pickup_datetime, pu_location_id, do_location_id, fare_amount, COUNT(*) AS row_count
FROM staged
GROUP BY pickup_datetime, pu_location_id, do_location_id, fare_amount
HAVING COUNT(*) > 1
