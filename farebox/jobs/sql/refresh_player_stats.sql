-- The five checks of player stats built from a copy of the profiles.
WITH r AS (
    SELECT 'not_null' AS check_name, 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS violations FROM stats
    UNION ALL SELECT 'unique', 'name', COUNT(name) - COUNT(DISTINCT name) FROM stats
    UNION ALL SELECT 'not_null', 'player_count', COUNT(*) FILTER (WHERE player_count IS NULL) FROM stats
    UNION ALL SELECT 'positive', 'player_count', COUNT(*) FILTER (WHERE player_count <= 0) FROM stats
    UNION ALL SELECT 'more_than_one_row', NULL, CASE WHEN COUNT(*) > 1 THEN 0 ELSE 1 END FROM stats
)
SELECT check_name, column_name, violations, violations = 0 AS passed FROM r
