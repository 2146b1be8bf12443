-- Raw trips staging rejects for January-June 2024, with the first broken rule.
SELECT * FROM (
    SELECT *, CASE
        WHEN pickup_datetime IS NULL THEN 'pickup_null'
        WHEN NOT (pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00') THEN 'outside_window'
        WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'fare_invalid'
        WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'distance_invalid'
        WHEN total_amount IS NULL OR total_amount < 0 THEN 'total_invalid'
        WHEN dropoff_datetime IS NULL THEN 'dropoff_null'
        WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
        WHEN tip_amount < 0 THEN 'tip_negative'
    END AS reason
    FROM trip_extracts
) WHERE reason IS NOT NULL
