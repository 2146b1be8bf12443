-- Duplication per pickup day under the five-column trip key.
WITH rows AS (SELECT * FROM trip_extracts WHERE pickup_datetime IS NOT NULL),
keys AS (
    SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
           bool_or(taxi_type = 'yellow') AND bool_or(taxi_type = 'green') AS multi
    FROM rows GROUP BY ALL
),
per_day_rows AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, COUNT(*) AS raw_rows FROM rows GROUP BY 1),
per_day_distinct AS (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date, COUNT(*) AS distinct_full
    FROM (SELECT DISTINCT * FROM rows) GROUP BY 1
),
per_day_keys AS (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date, COUNT(*) AS distinct_keys,
           COUNT(*) FILTER (WHERE multi) AS multi_type_keys
    FROM keys GROUP BY 1
)
SELECT r.trip_date, r.raw_rows, k.distinct_keys, r.raw_rows - d.distinct_full AS exact_repeat_rows, k.multi_type_keys
FROM per_day_rows r JOIN per_day_distinct d USING (trip_date) JOIN per_day_keys k USING (trip_date)
