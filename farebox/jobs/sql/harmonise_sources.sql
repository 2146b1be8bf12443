-- Yellow and green rows on the canonical columns, numbers as double, NaN kept.
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       'yellow' AS taxi_type, passenger_count::DOUBLE AS passenger_count,
       trip_distance::DOUBLE AS trip_distance, payment_type::DOUBLE AS payment_type,
       fare_amount::DOUBLE AS fare_amount, tip_amount::DOUBLE AS tip_amount,
       tolls_amount::DOUBLE AS tolls_amount, total_amount::DOUBLE AS total_amount,
       PULocationID::DOUBLE AS pu_location_id, DOLocationID::DOUBLE AS do_location_id,
       RatecodeID::DOUBLE AS rate_code_id, congestion_surcharge::DOUBLE AS congestion_surcharge,
       VendorID::DOUBLE AS vendor_id
FROM yellow_tripdata
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, 'green', passenger_count::DOUBLE,
       trip_distance::DOUBLE, payment_type::DOUBLE, fare_amount::DOUBLE, tip_amount::DOUBLE,
       tolls_amount::DOUBLE, total_amount::DOUBLE, PULocationID::DOUBLE, DOLocationID::DOUBLE,
       RatecodeID::DOUBLE, NULL::DOUBLE, VendorID::DOUBLE
FROM green_tripdata
