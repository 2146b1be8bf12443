-- Three scalar checks over the raw trips, each expected to equal 1.
WITH s AS (
    SELECT
        CASE WHEN COUNT(*) > 0 THEN 1 ELSE 0 END AS has_rows,
        CASE WHEN COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) = 0 THEN 1 ELSE 0 END AS no_reversed_trips,
        CASE WHEN COUNT(*) FILTER (WHERE fare_amount > 500) = 0 THEN 1 ELSE 0 END AS fares_bounded
    FROM trip_extracts
)
SELECT 'has_rows' AS check_name, CAST(has_rows AS BIGINT) AS actual, CAST(1 AS BIGINT) AS expected, has_rows = 1 AS passed FROM s
UNION ALL SELECT 'no_reversed_trips', no_reversed_trips, 1, no_reversed_trips = 1 FROM s
UNION ALL SELECT 'fares_bounded', fares_bounded, 1, fares_bounded = 1 FROM s
