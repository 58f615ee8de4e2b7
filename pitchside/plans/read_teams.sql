-- Team id and code of every team feed; a repeated id takes its later entry.
WITH tl AS (
  SELECT feed_id, fetched_at, from_json(body, '{"teams":[{"id":"BIGINT","short_name":"VARCHAR"}]}').teams AS ts
  FROM team_feeds),
te AS (SELECT feed_id, fetched_at, unnest(ts) AS t, generate_subscripts(ts, 1) AS i FROM tl)
SELECT feed_id, fetched_at, t.id AS team_id, arg_max(t.short_name, i) AS short_name
FROM te WHERE t.id IS NOT NULL GROUP BY feed_id, fetched_at, t.id
