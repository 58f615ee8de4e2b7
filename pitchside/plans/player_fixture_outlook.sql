-- Expected points of each player in each of the team's upcoming fixtures.
WITH tf AS (SELECT * FROM team_feeds ORDER BY fetched_at DESC, feed_id DESC LIMIT 1),
tl AS (SELECT from_json(body, '{"teams":[{"id":"BIGINT","short_name":"VARCHAR"}]}').teams AS ts FROM tf),
te AS (SELECT unnest(ts) AS t, generate_subscripts(ts, 1) AS i FROM tl),
feed_codes AS (SELECT t.id AS team_id, arg_max(t.short_name, i) AS short_name FROM te
               WHERE t.id IS NOT NULL GROUP BY t.id),
codes AS (SELECT coalesce(o.team_id, f.team_id) AS team_id, coalesce(o.short_name, f.short_name) AS short_name
          FROM feed_codes f FULL JOIN team_overrides o ON o.team_id = f.team_id),
ff AS (SELECT * FROM fixture_feeds
       QUALIFY row_number() OVER (PARTITION BY league ORDER BY fetched_at DESC, feed_id DESC) = 1),
fl AS (SELECT league, from_json(body, '[{"id":"BIGINT","event":"INTEGER","kickoff_time":"VARCHAR","finished":"BOOLEAN","team_h":"BIGINT","team_a":"BIGINT"}]') AS fs FROM ff),
fx AS (SELECT league, x.id AS fixture_id, x.event AS gameweek, CAST(x.kickoff_time AS TIMESTAMPTZ) AS kickoff_time,
              x.finished, x.team_h, x.team_a FROM (SELECT league, unnest(fs) AS x FROM fl)),
kept AS (SELECT * FROM fx WHERE kickoff_time IS NOT NULL AND NOT coalesce(finished, false)),
sides AS (
  SELECT k.*, h.short_name AS team, a.short_name AS opp, 'H' AS venue, team_h AS team_id FROM kept k
    LEFT JOIN codes h ON h.team_id = k.team_h LEFT JOIN codes a ON a.team_id = k.team_a
  UNION ALL
  SELECT k.*, a.short_name AS team, h.short_name AS opp, 'A' AS venue, team_a AS team_id FROM kept k
    LEFT JOIN codes h ON h.team_id = k.team_h LEFT JOIN codes a ON a.team_id = k.team_a),
sq1 AS (
  SELECT season, opp, pos, venue, count(*) AS n, avg(fpts) AS af
  FROM player_match GROUP BY season, opp, pos, venue),
sq2 AS (SELECT season, opp, pos, count(*) AS n, avg(fpts) AS af FROM player_match GROUP BY season, opp, pos),
sq3 AS (SELECT season, opp, count(*) AS n, avg(fpts) AS af FROM player_match GROUP BY season, opp),
sq4 AS (SELECT opp, count(*) AS n, avg(fpts) AS af FROM player_match GROUP BY opp),
base AS (
  SELECT sq1.season, sq1.opp, sq1.pos, sq1.venue,
    CASE WHEN sq1.n > 50 THEN 'sq1' WHEN sq2.n > 50 THEN 'sq2'
         WHEN sq3.n > 50 THEN 'sq3' ELSE 'sq4' END AS tier,
    CASE WHEN sq1.n > 50 THEN sq1.af WHEN sq2.n > 50 THEN sq2.af
         WHEN sq3.n > 50 THEN sq3.af ELSE sq4.af END AS gf
  FROM sq1
  JOIN sq2 ON sq1.season = sq2.season AND sq1.opp = sq2.opp AND sq1.pos = sq2.pos
  JOIN sq3 ON sq1.season = sq3.season AND sq1.opp = sq3.opp
  JOIN sq4 ON sq1.opp = sq4.opp),
latest AS (SELECT max(season) AS season FROM player_match),
season_mean AS (SELECT season, avg(fpts) AS sf FROM player_match GROUP BY season),
adj AS (
  SELECT pm.*, round_even((pm.fpts - b.gf + s.sf) * 100, 0) / 100 + 0.0 AS fresh
  FROM player_match pm
  LEFT JOIN base b ON pm.season = b.season AND pm.opp = b.opp AND pm.pos = b.pos AND pm.venue = b.venue
  LEFT JOIN season_mean s ON pm.season = s.season AND b.season IS NOT NULL
  WHERE pm.season = (SELECT season FROM latest)),
players AS (
  SELECT player_id, arg_max_null(team, (match_date, id)) AS team, arg_max_null(pos, (match_date, id)) AS pos,
         avg(fresh) AS form
  FROM adj GROUP BY player_id)
SELECT p.player_id, s.team, s.gameweek, s.opp, s.venue,
  p.form + b.gf - (SELECT sf FROM season_mean WHERE season = (SELECT season FROM latest)) AS expected_fpts
FROM sides s
JOIN players p ON p.team = s.team AND p.pos IS NOT NULL
LEFT JOIN base b ON b.season = (SELECT season FROM latest) AND b.opp = s.opp AND b.pos = p.pos AND b.venue = s.venue
