-- Each player's mean points at home and away per season.
SELECT player_id, season,
  count(*) FILTER (WHERE venue = 'H') AS n_home,
  count(*) FILTER (WHERE venue = 'A') AS n_away,
  avg(fpts) FILTER (WHERE venue = 'H') AS avg_home_fpts,
  avg(fpts) FILTER (WHERE venue = 'A') AS avg_away_fpts
FROM player_match
WHERE season IS NOT NULL AND fpts IS NOT NULL AND venue IN ('H', 'A')
GROUP BY player_id, season
