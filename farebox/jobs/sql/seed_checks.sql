-- The twelve checks of the three code lookups.
WITH r AS (
    SELECT 'payment_types.not_null' AS check_name, 'payment_type_id' AS column_name, COUNT(*) FILTER (WHERE payment_type_id IS NULL) AS violations FROM payment_types
    UNION ALL SELECT 'payment_types.unique', 'payment_type_id', COUNT(payment_type_id) - COUNT(DISTINCT payment_type_id) FROM payment_types
    UNION ALL SELECT 'payment_types.not_null', 'payment_type_name', COUNT(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_types
    UNION ALL SELECT 'rate_codes.not_null', 'rate_code_id', COUNT(*) FILTER (WHERE rate_code_id IS NULL) FROM rate_codes
    UNION ALL SELECT 'rate_codes.unique', 'rate_code_id', COUNT(rate_code_id) - COUNT(DISTINCT rate_code_id) FROM rate_codes
    UNION ALL SELECT 'rate_codes.not_null', 'rate_code_name', COUNT(*) FILTER (WHERE rate_code_name IS NULL) FROM rate_codes
    UNION ALL SELECT 'taxi_zones.not_null', 'location_id', COUNT(*) FILTER (WHERE location_id IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones.not_null', 'borough', COUNT(*) FILTER (WHERE borough IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones.not_null', 'zone', COUNT(*) FILTER (WHERE zone IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones.not_null', 'service_zone', COUNT(*) FILTER (WHERE service_zone IS NULL) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones.unique', 'location_id', COUNT(location_id) - COUNT(DISTINCT location_id) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones.positive', 'location_id', COUNT(*) FILTER (WHERE location_id <= 0) FROM taxi_zones
)
SELECT check_name, column_name, violations, violations = 0 AS passed FROM r
