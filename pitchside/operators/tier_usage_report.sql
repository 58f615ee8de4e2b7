-- Situations and fact rows served by each back-off tier, per season.
WITH sq1 AS (
  SELECT season, opp, pos, venue, count(*) AS n FROM player_match GROUP BY season, opp, pos, venue),
sq2 AS (SELECT season, opp, pos, count(*) AS n FROM player_match GROUP BY season, opp, pos),
sq3 AS (SELECT season, opp, count(*) AS n FROM player_match GROUP BY season, opp),
base AS (
  SELECT sq1.season, sq1.n AS rows_in_situation,
    CASE WHEN sq1.n > 50 THEN 'sq1' WHEN sq2.n > 50 THEN 'sq2'
         WHEN sq3.n > 50 THEN 'sq3' ELSE 'sq4' END AS tier
  FROM sq1
  JOIN sq2 ON sq1.season = sq2.season AND sq1.opp = sq2.opp AND sq1.pos = sq2.pos
  JOIN sq3 ON sq1.season = sq3.season AND sq1.opp = sq3.opp
  WHERE sq1.venue IS NOT NULL)
SELECT season, tier, count(*) AS n_situations, sum(rows_in_situation) AS n_rows
FROM base GROUP BY season, tier
