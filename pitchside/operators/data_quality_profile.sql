-- Null counts of every fact column but id and season, per season.
WITH u AS (
  SELECT season, unnest(['player_id', 'player', 'pos', 'match_date', 'team', 'opp', 'venue', 'score', 'minutes', 'fpts', 'ghost_fpts', 'adjusted_fpts', 'adjusted_ghost_fpts', 'goals', 'assists', 'clean_sheets', 's', 'sot', 'kp', 'cos', 'acnc', 'tkw', 'interceptions', 'bs', 'clr', 'aer', 'dis', 'erg', 'yc', 'rc', 'pkm', 'pkd', 'og', 'gao']) AS column_name, unnest([player_id IS NULL, player IS NULL, pos IS NULL, match_date IS NULL, team IS NULL, opp IS NULL, venue IS NULL, score IS NULL, minutes IS NULL, fpts IS NULL, ghost_fpts IS NULL, adjusted_fpts IS NULL, adjusted_ghost_fpts IS NULL, goals IS NULL, assists IS NULL, clean_sheets IS NULL, s IS NULL, sot IS NULL, kp IS NULL, cos IS NULL, acnc IS NULL, tkw IS NULL, interceptions IS NULL, bs IS NULL, clr IS NULL, aer IS NULL, dis IS NULL, erg IS NULL, yc IS NULL, rc IS NULL, pkm IS NULL, pkd IS NULL, og IS NULL, gao IS NULL]) AS is_null
  FROM player_match)
SELECT season, column_name, count(*) AS n_rows, count(*) FILTER (WHERE is_null) AS n_null
FROM u GROUP BY season, column_name
