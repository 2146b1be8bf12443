-- One typed raw row per landed yellow or green row of January-June 2024.
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       'yellow' AS taxi_type,
       CASE WHEN NOT isnan(passenger_count) AND passenger_count = floor(passenger_count) THEN CAST(passenger_count AS BIGINT) END AS passenger_count,
       CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
       CAST(payment_type AS BIGINT) AS payment_type,
       CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
       CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
       CASE WHEN NOT isnan(RatecodeID) AND RatecodeID = floor(RatecodeID) THEN CAST(RatecodeID AS BIGINT) END AS rate_code_id,
       CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       CAST(VendorID AS BIGINT) AS vendor_id,
       TIMESTAMP '2024-07-02 00:00:00' AS extracted_at
FROM yellow_tripdata
WHERE source_file IN ('yellow_tripdata_2024-01.parquet', 'yellow_tripdata_2024-02.parquet',
                      'yellow_tripdata_2024-03.parquet', 'yellow_tripdata_2024-04.parquet',
                      'yellow_tripdata_2024-05.parquet', 'yellow_tripdata_2024-06.parquet')
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, 'green',
       CAST(passenger_count AS BIGINT),
       CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END,
       CAST(payment_type AS BIGINT),
       CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END,
       CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END,
       CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END,
       CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(RatecodeID AS BIGINT),
       NULL::DOUBLE, CAST(VendorID AS BIGINT), TIMESTAMP '2024-07-02 00:00:00'
FROM green_tripdata
WHERE source_file IN ('green_tripdata_2024-01.parquet', 'green_tripdata_2024-02.parquet',
                      'green_tripdata_2024-03.parquet', 'green_tripdata_2024-04.parquet',
                      'green_tripdata_2024-05.parquet', 'green_tripdata_2024-06.parquet')
