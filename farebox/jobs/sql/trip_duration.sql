-- Whole elapsed seconds, truncated, in minutes rounded to 2 decimals.
SELECT pickup_datetime, dropoff_datetime,
       ROUND(CAST(date_sub('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60.0, 2)
           AS trip_duration_minutes
FROM trip_extracts
