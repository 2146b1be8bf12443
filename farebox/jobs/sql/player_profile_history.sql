-- Versions of each player's profile: runs of consecutive fetches with equal columns.
WITH fetches AS (
    SELECT DISTINCT player_id, fetched_at, username, name, title, country, followers, status, is_streamer, joined, bio
    FROM player_profiles
),
marked AS (
    SELECT *, lag(fetched_at) OVER w IS NULL
        OR username IS DISTINCT FROM lag(username) OVER w OR name IS DISTINCT FROM lag(name) OVER w
        OR title IS DISTINCT FROM lag(title) OVER w OR country IS DISTINCT FROM lag(country) OVER w
        OR followers IS DISTINCT FROM lag(followers) OVER w OR status IS DISTINCT FROM lag(status) OVER w
        OR is_streamer IS DISTINCT FROM lag(is_streamer) OVER w OR joined IS DISTINCT FROM lag(joined) OVER w
        OR bio IS DISTINCT FROM lag(bio) OVER w AS is_change
    FROM fetches
    WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at)
)
SELECT player_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at) AS valid_to,
       username, name, title, country, followers, status, is_streamer, joined, bio
FROM marked WHERE is_change
