-- All 47 declared checks, one row per check, with the table each covers.
WITH r AS (
    SELECT 'payment_types' AS table_name, 'not_null' AS check_name, 'payment_type_id' AS column_name, COUNT(*) FILTER (WHERE payment_type_id IS NULL) AS violations FROM payment_types
    UNION ALL SELECT 'payment_types', 'unique', 'payment_type_id', COUNT(payment_type_id) - COUNT(DISTINCT payment_type_id) FROM payment_types
    UNION ALL SELECT 'payment_types', 'not_null', 'payment_type_name', COUNT(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_types
    UNION ALL SELECT 'rate_codes', 'not_null', 'rate_code_id', COUNT(*) FILTER (WHERE rate_code_id IS NULL) FROM rate_codes
    UNION ALL SELECT 'rate_codes', 'unique', 'rate_code_id', COUNT(rate_code_id) - COUNT(DISTINCT rate_code_id) FROM rate_codes
    UNION ALL SELECT 'rate_codes', 'not_null', 'rate_code_name', COUNT(*) FILTER (WHERE rate_code_name IS NULL) FROM rate_codes
    UNION ALL SELECT 'taxi_zones', 'not_null', 'location_id', COUNT(*) FILTER (WHERE location_id IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones', 'not_null', 'borough', COUNT(*) FILTER (WHERE borough IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones', 'not_null', 'zone', COUNT(*) FILTER (WHERE zone IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones', 'not_null', 'service_zone', COUNT(*) FILTER (WHERE service_zone IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones', 'unique', 'location_id', COUNT(location_id) - COUNT(DISTINCT location_id) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones', 'positive', 'location_id', COUNT(*) FILTER (WHERE location_id <= 0) FROM taxi_zones
    UNION ALL SELECT 'staged', 'not_null', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'dropoff_datetime', COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'pu_location_id', COUNT(*) FILTER (WHERE pu_location_id IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'do_location_id', COUNT(*) FILTER (WHERE do_location_id IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'fare_amount', COUNT(*) FILTER (WHERE fare_amount IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'not_null', 'total_amount', COUNT(*) FILTER (WHERE total_amount IS NULL) FROM staged
    UNION ALL SELECT 'staged', 'non_negative', 'passenger_count', COUNT(*) FILTER (WHERE passenger_count < 0) FROM staged
    UNION ALL SELECT 'staged', 'non_negative', 'trip_distance', COUNT(*) FILTER (WHERE trip_distance < 0) FROM staged
    UNION ALL SELECT 'staged', 'non_negative', 'tip_amount', COUNT(*) FILTER (WHERE tip_amount < 0) FROM staged
    UNION ALL SELECT 'staged', 'non_negative', 'tolls_amount', COUNT(*) FILTER (WHERE tolls_amount < 0) FROM staged
    UNION ALL SELECT 'staged', 'non_negative', 'trip_duration_minutes', COUNT(*) FILTER (WHERE trip_duration_minutes < 0) FROM staged
    UNION ALL SELECT 'staged', 'accepted_values', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) FROM staged
    UNION ALL SELECT 'staged', 'row_count_greater_than_zero', NULL, CASE WHEN COUNT(*) > 0 THEN 0 ELSE 1 END FROM staged
    UNION ALL SELECT 'staged', 'dropoff_after_pickup', NULL, COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) FROM staged
    UNION ALL SELECT 'trips_report', 'not_null', 'trip_date', COUNT(*) FILTER (WHERE trip_date IS NULL) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'not_null', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type IS NULL) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'positive', 'trip_count', COUNT(*) FILTER (WHERE trip_count <= 0) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'non_negative', 'total_passengers', COUNT(*) FILTER (WHERE total_passengers < 0) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'non_negative', 'total_fare', COUNT(*) FILTER (WHERE total_fare < 0) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'non_negative', 'total_tip', COUNT(*) FILTER (WHERE total_tip < 0) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'non_negative', 'total_tolls', COUNT(*) FILTER (WHERE total_tolls < 0) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'non_negative', 'total_revenue', COUNT(*) FILTER (WHERE total_revenue < 0) FROM trips_rep
    UNION ALL SELECT 'trips_report', 'avg_fare_reasonable', NULL, COUNT(*) FILTER (
        WHERE trip_count > 10 AND payment_type_name NOT IN ('dispute', 'unknown', 'voided_trip')
          AND (avg_fare > 500 OR avg_fare < 0)) FROM trips_rep
    UNION ALL SELECT 'borough_report', 'not_null', 'trip_date', COUNT(*) FILTER (WHERE trip_date IS NULL) FROM borough_rep
    UNION ALL SELECT 'borough_report', 'positive', 'trip_count', COUNT(*) FILTER (WHERE trip_count <= 0) FROM borough_rep
    UNION ALL SELECT 'borough_report', 'non_negative', 'total_revenue', COUNT(*) FILTER (WHERE total_revenue < 0) FROM borough_rep
    UNION ALL SELECT 'rate_code_report', 'not_null', 'trip_date', COUNT(*) FILTER (WHERE trip_date IS NULL) FROM rate_rep
    UNION ALL SELECT 'rate_code_report', 'positive', 'trip_count', COUNT(*) FILTER (WHERE trip_count <= 0) FROM rate_rep
    UNION ALL SELECT 'rate_code_report', 'non_negative', 'total_revenue', COUNT(*) FILTER (WHERE total_revenue < 0) FROM rate_rep
    UNION ALL SELECT 'player_stats', 'not_null', 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM stats
    UNION ALL SELECT 'player_stats', 'unique', 'name', COUNT(name) - COUNT(DISTINCT name) FROM stats
    UNION ALL SELECT 'player_stats', 'not_null', 'player_count', COUNT(*) FILTER (WHERE player_count IS NULL) FROM stats
    UNION ALL SELECT 'player_stats', 'positive', 'player_count', COUNT(*) FILTER (WHERE player_count <= 0) FROM stats
    UNION ALL SELECT 'player_stats', 'more_than_one_row', NULL, CASE WHEN COUNT(*) > 1 THEN 0 ELSE 1 END FROM stats
)
SELECT table_name, check_name, column_name, violations, violations = 0 AS passed FROM r
