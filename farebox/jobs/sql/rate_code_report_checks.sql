-- The three checks of the rate code report.
WITH r AS (
    SELECT 'not_null' AS check_name, 'trip_date' AS column_name, COUNT(*) FILTER (WHERE trip_date IS NULL) AS violations FROM rate_rep
    UNION ALL SELECT 'positive', 'trip_count', COUNT(*) FILTER (WHERE trip_count <= 0) FROM rate_rep
    UNION ALL SELECT 'non_negative', 'total_revenue', COUNT(*) FILTER (WHERE total_revenue < 0) FROM rate_rep
)
SELECT check_name, column_name, violations, violations = 0 AS passed FROM r
