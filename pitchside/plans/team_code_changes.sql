-- Changes of a team's code between consecutive feeds listing it.
WITH tl AS (
  SELECT feed_id, fetched_at, from_json(body, '{"teams":[{"id":"BIGINT","short_name":"VARCHAR"}]}').teams AS ts
  FROM team_feeds),
te AS (SELECT feed_id, fetched_at, unnest(ts) AS t, generate_subscripts(ts, 1) AS i FROM tl),
teams AS (SELECT feed_id, fetched_at, t.id AS team_id, arg_max(t.short_name, i) AS short_name
          FROM te WHERE t.id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(short_name) OVER w AS old_code, lag(feed_id) OVER w AS prev_feed FROM teams
      WINDOW w AS (PARTITION BY team_id ORDER BY fetched_at, feed_id))
SELECT team_id, old_code, short_name AS new_code, fetched_at AS changed_at
FROM l WHERE prev_feed IS NOT NULL AND old_code IS DISTINCT FROM short_name
