-- One raw row per trip key: latest extraction, then the other columns ascending.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
        ORDER BY extracted_at DESC NULLS LAST, taxi_type ASC NULLS LAST,
                 passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
                 payment_type ASC NULLS LAST, tip_amount ASC NULLS LAST,
                 tolls_amount ASC NULLS LAST, total_amount ASC NULLS LAST,
                 rate_code_id ASC NULLS LAST, congestion_surcharge ASC NULLS LAST,
                 vendor_id ASC NULLS LAST
    ) AS rn
    FROM trip_extracts
) WHERE rn = 1
