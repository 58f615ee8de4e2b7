-- Mean points over each scored match and the four scored matches before it.
SELECT id, player_id, match_date,
  (count(*) OVER w)::INTEGER AS n_in_window,
  avg(fpts) OVER w AS form5
FROM player_match
WHERE fpts IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY match_date, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
