-- Payment methods ranked by total trips of the staged trips (the trips report's counts).
WITH t AS (
    SELECT payment_type_name, COUNT(*) AS trip_count FROM staged GROUP BY 1
)
SELECT payment_type_name, trip_count,
       CAST(row_number() OVER (ORDER BY trip_count DESC, payment_type_name ASC NULLS LAST) AS INTEGER) AS rank
FROM t QUALIFY rank <= 10
