-- Daily share of staged trips touching an airport service zone.
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE pickup_service_zone = 'Airports' OR dropoff_service_zone = 'Airports') AS airport_trips,
       (COUNT(*) FILTER (WHERE pickup_service_zone = 'Airports' OR dropoff_service_zone = 'Airports'))::DOUBLE / COUNT(*) AS airport_share,
       COALESCE(SUM(total_amount) FILTER (WHERE pickup_service_zone = 'Airports' OR dropoff_service_zone = 'Airports'), 0.0) AS airport_revenue
FROM staged GROUP BY 1, 2
