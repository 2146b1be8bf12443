-- The most recent fetch of each player.
SELECT * FROM player_profiles
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) = 1
