-- Per player, the smallest capture attempt whose pages all show a season label.
WITH p AS (SELECT DISTINCT capture_id, player_id, attempt, season FROM profile_pages),
a AS (SELECT player_id, attempt, bool_and(season <> '') AS complete, count(DISTINCT capture_id) AS n_pages
      FROM p GROUP BY player_id, attempt)
SELECT player_id, min(attempt) AS attempt, arg_min(n_pages, attempt) AS n_pages
FROM a WHERE complete GROUP BY player_id
