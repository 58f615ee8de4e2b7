-- Opponents ranked within season and position by mean points conceded, easiest first.
WITH g AS (
  SELECT season, pos, opp, count(*) AS n, avg(fpts) AS avg_fpts_conceded
  FROM player_match
  WHERE season IS NOT NULL AND pos IS NOT NULL AND opp IS NOT NULL AND fpts IS NOT NULL
  GROUP BY season, pos, opp)
SELECT *, (rank() OVER (PARTITION BY season, pos ORDER BY avg_fpts_conceded DESC))::INTEGER AS difficulty_rank
FROM g
