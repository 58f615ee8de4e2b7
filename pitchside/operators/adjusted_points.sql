-- Adjusted points of every fully keyed match: value - chosen group mean + season mean,
-- rounded to two places with ties to even.
WITH sq1 AS (
  SELECT season, opp, pos, venue, count(*) AS n, avg(fpts) AS af, avg(ghost_fpts) AS ag
  FROM player_match GROUP BY season, opp, pos, venue),
sq2 AS (
  SELECT season, opp, pos, count(*) AS n, avg(fpts) AS af, avg(ghost_fpts) AS ag
  FROM player_match GROUP BY season, opp, pos),
sq3 AS (
  SELECT season, opp, count(*) AS n, avg(fpts) AS af, avg(ghost_fpts) AS ag
  FROM player_match GROUP BY season, opp),
sq4 AS (
  SELECT opp, count(*) AS n, avg(fpts) AS af, avg(ghost_fpts) AS ag
  FROM player_match GROUP BY opp),
season_mean AS (
  SELECT season, avg(fpts) AS sf, avg(ghost_fpts) AS sg FROM player_match GROUP BY season),
base AS (
  SELECT sq1.season, sq1.opp, sq1.pos, sq1.venue,
    CASE WHEN sq1.n > 50 THEN 'sq1' WHEN sq2.n > 50 THEN 'sq2'
         WHEN sq3.n > 50 THEN 'sq3' ELSE 'sq4' END AS tier,
    CASE WHEN sq1.n > 50 THEN sq1.af WHEN sq2.n > 50 THEN sq2.af
         WHEN sq3.n > 50 THEN sq3.af ELSE sq4.af END AS gf,
    CASE WHEN sq1.n > 50 THEN sq1.ag WHEN sq2.n > 50 THEN sq2.ag
         WHEN sq3.n > 50 THEN sq3.ag ELSE sq4.ag END AS gg
  FROM sq1
  JOIN sq2 ON sq1.season = sq2.season AND sq1.opp = sq2.opp AND sq1.pos = sq2.pos
  JOIN sq3 ON sq1.season = sq3.season AND sq1.opp = sq3.opp
  JOIN sq4 ON sq1.opp = sq4.opp)
SELECT pm.id, b.tier,
  round_even((pm.fpts - b.gf + s.sf) * 100, 0) / 100 + 0.0 AS adjusted_fpts,
  round_even((pm.ghost_fpts - b.gg + s.sg) * 100, 0) / 100 + 0.0 AS adjusted_ghost_fpts
FROM player_match pm
JOIN base b ON pm.season = b.season AND pm.opp = b.opp AND pm.pos = b.pos AND pm.venue = b.venue
JOIN season_mean s ON pm.season = s.season
