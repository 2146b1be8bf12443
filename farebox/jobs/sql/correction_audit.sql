-- Consecutive extractions of a trip whose tip or total changed.
WITH per_run AS (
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
),
paired AS (
    SELECT *,
        lag(extracted_at) OVER w AS first_extracted_at,
        lag(tip) OVER w AS old_tip,
        lag(total) OVER w AS old_total,
        row_number() OVER w AS run_index
    FROM per_run
    WINDOW w AS (PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
                 ORDER BY extracted_at)
)
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
       first_extracted_at, extracted_at AS second_extracted_at, old_tip, tip AS new_tip, old_total, total AS new_total
FROM paired
WHERE run_index > 1 AND (old_tip IS DISTINCT FROM tip OR old_total IS DISTINCT FROM total)
