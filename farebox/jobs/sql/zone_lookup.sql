-- Raw trips with pickup and dropoff zone attributes.
SELECT t.*,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM trip_extracts t
LEFT JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.do_location_id = dz.location_id
