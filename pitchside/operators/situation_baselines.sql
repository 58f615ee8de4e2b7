-- Most specific back-off group with more than 50 rows for each situation.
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
  FROM player_match GROUP BY opp)
SELECT sq1.season, sq1.opp, sq1.pos, sq1.venue,
  CASE WHEN sq1.n > 50 THEN 'sq1' WHEN sq2.n > 50 THEN 'sq2'
       WHEN sq3.n > 50 THEN 'sq3' ELSE 'sq4' END AS tier,
  CASE WHEN sq1.n > 50 THEN sq1.n WHEN sq2.n > 50 THEN sq2.n
       WHEN sq3.n > 50 THEN sq3.n ELSE sq4.n END AS group_n,
  CASE WHEN sq1.n > 50 THEN sq1.af WHEN sq2.n > 50 THEN sq2.af
       WHEN sq3.n > 50 THEN sq3.af ELSE sq4.af END AS group_avg_fpts,
  CASE WHEN sq1.n > 50 THEN sq1.ag WHEN sq2.n > 50 THEN sq2.ag
       WHEN sq3.n > 50 THEN sq3.ag ELSE sq4.ag END AS group_avg_ghost_fpts
FROM sq1
JOIN sq2 ON sq1.season = sq2.season AND sq1.opp = sq2.opp AND sq1.pos = sq2.pos
JOIN sq3 ON sq1.season = sq3.season AND sq1.opp = sq3.opp
JOIN sq4 ON sq1.opp = sq4.opp
