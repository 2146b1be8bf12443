-- Repeated non-NULL values in chosen columns.
SELECT 'unique' AS check_name, column_name, violations, violations = 0 AS passed FROM (
    SELECT 'player_profiles.player_id' AS column_name, COUNT(player_id) - COUNT(DISTINCT player_id) AS violations FROM player_profiles
    UNION ALL SELECT 'player_profiles.username', COUNT(username) - COUNT(DISTINCT username) FROM player_profiles
    UNION ALL SELECT 'taxi_zones.location_id', COUNT(location_id) - COUNT(DISTINCT location_id) FROM taxi_zones
    UNION ALL SELECT 'taxi_zones.zone', COUNT(zone) - COUNT(DISTINCT zone) FROM taxi_zones
)
