-- For-hire text times as UTC timestamps; offsets converted, junk NULL.
SELECT source_file,
       CASE WHEN regexp_matches(trim(pickup_datetime), '([+-][0-9]{2}(:?[0-9]{2})?|Z)$')
            THEN CAST(try_cast(trim(pickup_datetime) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
            ELSE try_cast(trim(pickup_datetime) AS TIMESTAMP) END AS pickup_datetime,
       CASE WHEN regexp_matches(trim(dropOff_datetime), '([+-][0-9]{2}(:?[0-9]{2})?|Z)$')
            THEN CAST(try_cast(trim(dropOff_datetime) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
            ELSE try_cast(trim(dropOff_datetime) AS TIMESTAMP) END AS dropoff_datetime
FROM fhv_tripdata
