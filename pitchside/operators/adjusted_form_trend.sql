-- Rolling mean of freshly adjusted points over each adjusted match and the four before it.
WITH sq1 AS (
  SELECT season, opp, pos, venue, count(*) AS n, avg(fpts) AS af
  FROM player_match GROUP BY season, opp, pos, venue),
sq2 AS (SELECT season, opp, pos, count(*) AS n, avg(fpts) AS af FROM player_match GROUP BY season, opp, pos),
sq3 AS (SELECT season, opp, count(*) AS n, avg(fpts) AS af FROM player_match GROUP BY season, opp),
sq4 AS (SELECT opp, count(*) AS n, avg(fpts) AS af FROM player_match GROUP BY opp),
season_mean AS (SELECT season, avg(fpts) AS sf FROM player_match GROUP BY season),
base AS (
  SELECT sq1.season, sq1.opp, sq1.pos, sq1.venue,
    CASE WHEN sq1.n > 50 THEN sq1.af WHEN sq2.n > 50 THEN sq2.af
         WHEN sq3.n > 50 THEN sq3.af ELSE sq4.af END AS gf
  FROM sq1
  JOIN sq2 ON sq1.season = sq2.season AND sq1.opp = sq2.opp AND sq1.pos = sq2.pos
  JOIN sq3 ON sq1.season = sq3.season AND sq1.opp = sq3.opp
  JOIN sq4 ON sq1.opp = sq4.opp),
adj AS (
  SELECT pm.id, pm.player_id, pm.match_date,
    round_even((pm.fpts - b.gf + s.sf) * 100, 0) / 100 + 0.0 AS fresh
  FROM player_match pm
  JOIN base b ON pm.season = b.season AND pm.opp = b.opp AND pm.pos = b.pos AND pm.venue = b.venue
  JOIN season_mean s ON pm.season = s.season)
SELECT id, player_id, match_date, (count(*) OVER w)::INTEGER AS n_in_window, avg(fresh) OVER w AS adjusted_form5
FROM adj WHERE fresh IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY match_date, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
