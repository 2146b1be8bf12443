-- Rows per exact display name; NULL names form one group.
SELECT name, COUNT(*) AS player_count FROM player_profiles GROUP BY name
