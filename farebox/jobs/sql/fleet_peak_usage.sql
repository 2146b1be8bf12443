-- Most trips under way at once per day and taxi type. The most are first reached where a trip,
-- or its part on a later day, starts.
WITH parts AS (
    SELECT taxi_type, CAST(day AS DATE) AS service_date,
           greatest(pickup_datetime, day) AS begins, least(dropoff_datetime, day + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT *, unnest(generate_series(CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP), dropoff_datetime, INTERVAL 1 DAY)) AS day
        FROM staged WHERE dropoff_datetime > pickup_datetime
    )
    WHERE dropoff_datetime > day
),
starts AS (SELECT DISTINCT service_date, taxi_type, begins AS instant FROM parts),
under_way AS (
    SELECT s.service_date, s.taxi_type, s.instant, count(*) AS trips
    FROM starts s JOIN parts p
      ON p.service_date = s.service_date AND p.taxi_type = s.taxi_type AND p.begins <= s.instant AND p.ends > s.instant
    GROUP BY ALL
)
SELECT service_date, taxi_type, trips AS peak_trips, instant AS peak_start
FROM under_way
QUALIFY row_number() OVER (PARTITION BY service_date, taxi_type ORDER BY trips DESC, instant) = 1
