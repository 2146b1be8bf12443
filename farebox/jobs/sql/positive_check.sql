-- Positive and non-negative checks on raw money and count columns.
WITH c AS (
    SELECT col AS column_name, v FROM (
        UNPIVOT (SELECT passenger_count::DOUBLE AS passenger_count, trip_distance, fare_amount,
                        tip_amount, tolls_amount, total_amount FROM trip_extracts)
        ON COLUMNS(*) INTO NAME col VALUE v
    )
)
SELECT 'positive' AS check_name, column_name, COUNT(*) FILTER (WHERE v <= 0) AS violations,
       COUNT(*) FILTER (WHERE v <= 0) = 0 AS passed
FROM c GROUP BY column_name
UNION ALL
SELECT 'non_negative', column_name, COUNT(*) FILTER (WHERE v < 0), COUNT(*) FILTER (WHERE v < 0) = 0
FROM c GROUP BY column_name
