-- Daily for-hire trips per dispatching base.
WITH parsed AS (
    SELECT dispatching_base_num, Affiliated_base_number,
           CASE WHEN regexp_matches(trim(pickup_datetime), '([+-][0-9]{2}(:?[0-9]{2})?|Z)$')
                THEN CAST(try_cast(trim(pickup_datetime) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                ELSE try_cast(trim(pickup_datetime) AS TIMESTAMP) END AS pickup
    FROM fhv_tripdata
)
SELECT CAST(pickup AS DATE) AS trip_date, dispatching_base_num, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE Affiliated_base_number IS NOT NULL
                        AND Affiliated_base_number IS DISTINCT FROM dispatching_base_num) AS shared_trips
FROM parsed WHERE pickup IS NOT NULL GROUP BY 1, 2
