-- Player counts per country and status from each player's latest profile.
WITH latest AS (
    SELECT * FROM player_profiles
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) = 1
)
SELECT country, status, COUNT(*) AS players,
       COUNT(*) FILTER (WHERE title IS NOT NULL) AS titled_players,
       COUNT(*) FILTER (WHERE is_streamer) AS streamers,
       COUNT(*) FILTER (WHERE last_online >= TIMESTAMP '2024-06-01 00:00:00') AS active_last_30d,
       CAST(SUM(followers) AS BIGINT) AS total_followers
FROM latest GROUP BY country, status
