-- Typed fixtures of every fixture feed snapshot.
WITH fl AS (
  SELECT feed_id, league, from_json(body, '[{"id":"BIGINT","event":"INTEGER","kickoff_time":"VARCHAR","finished":"BOOLEAN","team_h":"BIGINT","team_a":"BIGINT"}]') AS fs
  FROM fixture_feeds),
fe AS (SELECT feed_id, league, unnest(fs) AS x, generate_subscripts(fs, 1) - 1 AS fixture_idx FROM fl)
SELECT feed_id, league, fixture_idx::INTEGER AS fixture_idx, x.id AS fixture_id, x.event AS gameweek,
  CAST(x.kickoff_time AS TIMESTAMPTZ) AS kickoff_time, x.finished, x.team_h, x.team_a
FROM fe
