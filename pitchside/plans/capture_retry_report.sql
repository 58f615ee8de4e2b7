-- Attempts, pages and blank labels stored per player, and whether any attempt is complete.
WITH p AS (SELECT DISTINCT capture_id, player_id, attempt, season, fetched_at FROM profile_pages),
a AS (SELECT player_id, bool_or(complete) AS complete FROM (
        SELECT player_id, attempt, bool_and(season <> '') AS complete FROM p GROUP BY ALL) GROUP BY player_id)
SELECT p.player_id, count(DISTINCT attempt) AS n_attempts, count(DISTINCT capture_id) AS n_pages,
  count(DISTINCT capture_id) FILTER (WHERE season = '') AS n_blank_pages,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, any_value(a.complete) AS complete
FROM p JOIN a ON a.player_id = p.player_id
GROUP BY p.player_id
