-- Codes and counts as bigint: whole numbers kept, anything else NULL.
SELECT source_file,
       CASE WHEN NOT isnan(passenger_count) AND passenger_count = floor(passenger_count) THEN CAST(passenger_count AS BIGINT) END AS passenger_count,
       CASE WHEN NOT isnan(RatecodeID) AND RatecodeID = floor(RatecodeID) THEN CAST(RatecodeID AS BIGINT) END AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pu_location_id,
       CAST(DOLocationID AS BIGINT) AS do_location_id
FROM yellow_tripdata
UNION ALL
SELECT source_file, NULL, NULL,
       CASE WHEN NOT isnan(PUlocationID) AND PUlocationID = floor(PUlocationID) THEN CAST(PUlocationID AS BIGINT) END,
       CASE WHEN NOT isnan(DOlocationID) AND DOlocationID = floor(DOlocationID) THEN CAST(DOlocationID AS BIGINT) END
FROM fhv_tripdata
