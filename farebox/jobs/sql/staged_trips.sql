-- Staged trips over January-June 2024: valid rows in the window, the latest
-- extraction per trip key (fixed tie order), enriched from the lookups.
WITH valid AS (
    SELECT *
    FROM trip_extracts
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'
      AND fare_amount >= 0
      AND trip_distance >= 0
      AND total_amount >= 0
      AND dropoff_datetime >= pickup_datetime
      AND (tip_amount IS NULL OR tip_amount >= 0)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
        ORDER BY extracted_at DESC NULLS LAST, taxi_type ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
                 payment_type ASC NULLS LAST, tip_amount ASC NULLS LAST,
                 tolls_amount ASC NULLS LAST, total_amount ASC NULLS LAST,
                 rate_code_id ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
                 vendor_id ASC NULLS LAST
    ) AS rn
    FROM valid
)
SELECT
    t.pickup_datetime, t.dropoff_datetime, t.taxi_type, t.passenger_count, t.trip_distance,
    t.fare_amount, t.tip_amount, t.tolls_amount, t.total_amount, t.pu_location_id,
    t.do_location_id, t.rate_code_id, t.congestion_surcharge, t.vendor_id,
    p.payment_type_name, r.rate_code_name,
    pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
    dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
    ROUND(CAST(date_sub('second', t.pickup_datetime, t.dropoff_datetime) AS DOUBLE) / 60.0, 2)
        AS trip_duration_minutes
FROM ranked t
LEFT JOIN payment_types p ON t.payment_type = p.payment_type_id
LEFT JOIN rate_codes r ON t.rate_code_id = r.rate_code_id
LEFT JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.do_location_id = dz.location_id
WHERE t.rn = 1
