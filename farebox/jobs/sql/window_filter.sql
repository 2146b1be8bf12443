-- Raw trips with pickup in [2024-01-08, 2024-01-15).
SELECT * FROM trip_extracts
WHERE pickup_datetime >= TIMESTAMP '2024-01-08 00:00:00'
  AND pickup_datetime < TIMESTAMP '2024-01-15 00:00:00'
