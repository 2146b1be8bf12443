-- Distinct players per normalised display name.
SELECT name_key, COUNT(DISTINCT player_id) AS player_count FROM (
    SELECT lower(trim(nfc_normalize(name))) AS name_key, player_id FROM player_profiles
) WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key
