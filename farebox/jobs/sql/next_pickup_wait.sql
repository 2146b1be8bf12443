-- Median wait from each dropoff to the next later pickup of the taxi type in that zone.
WITH pickups AS (
    SELECT DISTINCT taxi_type, pu_location_id AS location_id, pickup_datetime AS next_pickup
    FROM staged WHERE pu_location_id IS NOT NULL
),
dropoffs AS (
    SELECT taxi_type, do_location_id AS location_id, dropoff_datetime FROM staged WHERE do_location_id IS NOT NULL
),
waits AS (
    SELECT d.*, epoch_us(p.next_pickup) - epoch_us(d.dropoff_datetime) AS wait
    FROM dropoffs d ASOF LEFT JOIN pickups p
      ON d.taxi_type = p.taxi_type AND d.location_id = p.location_id AND d.dropoff_datetime < p.next_pickup
)
SELECT location_id, taxi_type, CAST(hour(dropoff_datetime) AS INTEGER) AS dropoff_hour,
       count(*) AS dropoff_count, count(*) - count(wait) AS no_pickup_count,
       quantile_cont(CAST(wait AS DOUBLE), 0.5) / 60000000 AS median_wait_minutes
FROM waits GROUP BY ALL
