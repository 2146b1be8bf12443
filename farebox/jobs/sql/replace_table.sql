-- After replacement the table holds player stats over all profiles.
SELECT name, COUNT(*) AS player_count FROM player_profiles GROUP BY name
