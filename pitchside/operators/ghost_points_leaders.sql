-- Top 20 players per season and position by mean ghost points, at least 5 matches.
WITH g AS (
  SELECT season, pos, player_id, count(*) AS n, avg(ghost_fpts) AS avg_ghost_fpts,
         arg_max_null(player, id) AS player
  FROM player_match
  WHERE season IS NOT NULL AND pos IS NOT NULL AND ghost_fpts IS NOT NULL
  GROUP BY season, pos, player_id HAVING count(*) >= 5),
r AS (
  SELECT *, (row_number() OVER (PARTITION BY season, pos
               ORDER BY avg_ghost_fpts DESC, player_id ASC))::INTEGER AS rank FROM g)
SELECT season, pos, rank, player_id, player, n, avg_ghost_fpts FROM r WHERE rank <= 20
