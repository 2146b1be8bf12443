-- NULL count of every raw trip column.
SELECT 'not_null' AS check_name, column_name, violations, violations = 0 AS passed
FROM (
    UNPIVOT (
        SELECT
            COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
            COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_datetime,
            COUNT(*) FILTER (WHERE taxi_type IS NULL) AS taxi_type,
            COUNT(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
            COUNT(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
            COUNT(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
            COUNT(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
            COUNT(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
            COUNT(*) FILTER (WHERE tolls_amount IS NULL) AS tolls_amount,
            COUNT(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
            COUNT(*) FILTER (WHERE pu_location_id IS NULL) AS pu_location_id,
            COUNT(*) FILTER (WHERE do_location_id IS NULL) AS do_location_id,
            COUNT(*) FILTER (WHERE rate_code_id IS NULL) AS rate_code_id,
            COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS congestion_surcharge,
            COUNT(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
            COUNT(*) FILTER (WHERE extracted_at IS NULL) AS extracted_at
        FROM trip_extracts
    ) ON COLUMNS(*) INTO NAME column_name VALUE violations
)
