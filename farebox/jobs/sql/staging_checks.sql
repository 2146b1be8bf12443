-- The fifteen checks of the staged trips.
WITH r AS (
    SELECT 'not_null' AS check_name, 'pickup_datetime' AS column_name, COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS violations FROM staged
    UNION ALL SELECT 'not_null', 'dropoff_datetime', COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) FROM staged
    UNION ALL SELECT 'not_null', 'pu_location_id', COUNT(*) FILTER (WHERE pu_location_id IS NULL) FROM staged
    UNION ALL SELECT 'not_null', 'do_location_id', COUNT(*) FILTER (WHERE do_location_id IS NULL) FROM staged
    UNION ALL SELECT 'not_null', 'fare_amount', COUNT(*) FILTER (WHERE fare_amount IS NULL) FROM staged
    UNION ALL SELECT 'not_null', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type IS NULL) FROM staged
    UNION ALL SELECT 'not_null', 'total_amount', COUNT(*) FILTER (WHERE total_amount IS NULL) FROM staged
    UNION ALL SELECT 'non_negative', 'passenger_count', COUNT(*) FILTER (WHERE passenger_count < 0) FROM staged
    UNION ALL SELECT 'non_negative', 'trip_distance', COUNT(*) FILTER (WHERE trip_distance < 0) FROM staged
    UNION ALL SELECT 'non_negative', 'tip_amount', COUNT(*) FILTER (WHERE tip_amount < 0) FROM staged
    UNION ALL SELECT 'non_negative', 'tolls_amount', COUNT(*) FILTER (WHERE tolls_amount < 0) FROM staged
    UNION ALL SELECT 'non_negative', 'trip_duration_minutes', COUNT(*) FILTER (WHERE trip_duration_minutes < 0) FROM staged
    UNION ALL SELECT 'accepted_values', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) FROM staged
    UNION ALL SELECT 'row_count_greater_than_zero', NULL, CASE WHEN COUNT(*) > 0 THEN 0 ELSE 1 END FROM staged
    UNION ALL SELECT 'dropoff_after_pickup', NULL, COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) FROM staged
)
SELECT check_name, column_name, violations, violations = 0 AS passed FROM r
