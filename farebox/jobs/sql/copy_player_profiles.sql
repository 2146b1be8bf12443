-- The players table is an unchanged copy of the landed profiles.
SELECT * FROM player_profiles
