-- Values outside an allowed list; NULL never violates.
SELECT 'accepted_values' AS check_name, 'taxi_type' AS column_name,
       COUNT(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) AS violations,
       COUNT(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) = 0 AS passed
FROM trip_extracts
UNION ALL
SELECT 'accepted_values', 'payment_type',
       COUNT(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)),
       COUNT(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) = 0
FROM trip_extracts
