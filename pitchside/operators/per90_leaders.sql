-- Top 10 players per season and position by points per 90 minutes, at least 900 minutes.
WITH g AS (
  SELECT season, pos, player_id, sum(minutes)::BIGINT AS minutes, 90.0 * sum(fpts) / sum(minutes) AS fpts_per90
  FROM player_match
  WHERE season IS NOT NULL AND pos IS NOT NULL AND fpts IS NOT NULL AND minutes IS NOT NULL
  GROUP BY season, pos, player_id HAVING sum(minutes) >= 900),
r AS (
  SELECT *, (row_number() OVER (PARTITION BY season, pos
               ORDER BY fpts_per90 DESC, player_id ASC))::INTEGER AS rank FROM g)
SELECT season, pos, rank, player_id, minutes, fpts_per90 FROM r WHERE rank <= 10
