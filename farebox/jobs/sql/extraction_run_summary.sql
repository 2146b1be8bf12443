-- Per extraction run: rows, keys new or seen before, corrections and rejections.
WITH per_key_run AS (
    SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, extracted_at,
           COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE pickup_datetime IS NULL
               OR NOT (pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00')
               OR fare_amount IS NULL OR fare_amount < 0 OR trip_distance IS NULL OR trip_distance < 0
               OR total_amount IS NULL OR total_amount < 0 OR dropoff_datetime IS NULL
               OR dropoff_datetime < pickup_datetime OR tip_amount < 0) AS rejected
    FROM trip_extracts GROUP BY ALL
), flagged AS (
    SELECT *, extracted_at = MIN(extracted_at) OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount) AS is_new
    FROM per_key_run
), runs AS (
    SELECT extracted_at, CAST(SUM(rows) AS BIGINT) AS raw_rows, COUNT(*) AS distinct_keys,
           COUNT(*) FILTER (WHERE is_new) AS new_keys, COUNT(*) FILTER (WHERE NOT is_new) AS repeat_keys,
           CAST(SUM(rejected) AS BIGINT) AS rejected_rows
    FROM flagged GROUP BY extracted_at
), per_run AS (
    SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, extracted_at,
           tip_amount AS tip, total_amount AS total
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, extracted_at
            ORDER BY taxi_type ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
                     payment_type ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
                     total_amount ASC NULLS LAST, rate_code_id ASC NULLS LAST,
                     congestion_surcharge ASC NULLS LAST, vendor_id ASC NULLS LAST) AS rn
        FROM trip_extracts
    ) WHERE rn = 1
), changes AS (
    SELECT extracted_at,
           (lag(tip) OVER w IS DISTINCT FROM tip OR lag(total) OVER w IS DISTINCT FROM total) AS changed,
           row_number() OVER w AS run_index
    FROM per_run
    WINDOW w AS (PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
                 ORDER BY extracted_at)
), corrected AS (
    SELECT extracted_at, COUNT(*) AS corrected_keys FROM changes WHERE run_index > 1 AND changed GROUP BY 1
)
SELECT r.extracted_at, r.raw_rows, r.distinct_keys, r.new_keys, r.repeat_keys,
       CAST(COALESCE(c.corrected_keys, 0) AS BIGINT) AS corrected_keys, r.rejected_rows
FROM runs r LEFT JOIN corrected c USING (extracted_at)
