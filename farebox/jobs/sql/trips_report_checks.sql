-- The nine checks of the daily trips report.
WITH r AS (
    SELECT 'not_null' AS check_name, 'trip_date' AS column_name, COUNT(*) FILTER (WHERE trip_date IS NULL) AS violations FROM trips_rep
    UNION ALL SELECT 'not_null', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type IS NULL) FROM trips_rep
    UNION ALL SELECT 'positive', 'trip_count', COUNT(*) FILTER (WHERE trip_count <= 0) FROM trips_rep
    UNION ALL SELECT 'non_negative', 'total_passengers', COUNT(*) FILTER (WHERE total_passengers < 0) FROM trips_rep
    UNION ALL SELECT 'non_negative', 'total_fare', COUNT(*) FILTER (WHERE total_fare < 0) FROM trips_rep
    UNION ALL SELECT 'non_negative', 'total_tip', COUNT(*) FILTER (WHERE total_tip < 0) FROM trips_rep
    UNION ALL SELECT 'non_negative', 'total_tolls', COUNT(*) FILTER (WHERE total_tolls < 0) FROM trips_rep
    UNION ALL SELECT 'non_negative', 'total_revenue', COUNT(*) FILTER (WHERE total_revenue < 0) FROM trips_rep
    UNION ALL SELECT 'avg_fare_reasonable', NULL, COUNT(*) FILTER (
        WHERE trip_count > 10 AND payment_type_name NOT IN ('dispute', 'unknown', 'voided_trip')
          AND (avg_fare > 500 OR avg_fare < 0)) FROM trips_rep
)
SELECT check_name, column_name, violations, violations = 0 AS passed FROM r
