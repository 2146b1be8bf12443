-- Green amounts as doubles with NaN as NULL.
SELECT source_file,
       CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount
FROM green_tripdata
