-- Teams with no upcoming fixture, or more than one, in a gameweek of their league.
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
played AS (SELECT league, gameweek, team_id FROM sides WHERE gameweek IS NOT NULL),
g AS (SELECT DISTINCT league, gameweek FROM played),
t AS (SELECT DISTINCT league, tid AS team_id FROM (
        SELECT league, team_h AS tid FROM fx UNION ALL SELECT league, team_a FROM fx) WHERE tid IS NOT NULL),
cnt AS (SELECT league, gameweek, team_id, count(*) AS n FROM played GROUP BY ALL),
grid AS (SELECT t.league, t.team_id, g.gameweek FROM t JOIN g ON g.league = t.league)
SELECT grid.league, grid.gameweek, c.short_name AS team, coalesce(cnt.n, 0) AS n_fixtures
FROM grid
LEFT JOIN cnt ON cnt.league = grid.league AND cnt.gameweek = grid.gameweek AND cnt.team_id = grid.team_id
LEFT JOIN codes c ON c.team_id = grid.team_id
WHERE coalesce(cnt.n, 0) <> 1
