-- Longest run of consecutive matches with a goal or assist, per player.
WITH o AS (
  SELECT player_id, match_date, id, coalesce(goals + assists >= 1, false) AS ret,
    row_number() OVER (PARTITION BY player_id ORDER BY match_date, id) AS rn
  FROM player_match),
r AS (
  SELECT *, rn - row_number() OVER (PARTITION BY player_id ORDER BY match_date, id) AS island
  FROM o WHERE ret),
runs AS (
  SELECT player_id, island, count(*) AS len, min(rn) AS start_rn,
    arg_min(match_date, rn) AS streak_start, arg_max(match_date, rn) AS streak_end
  FROM r GROUP BY player_id, island),
best AS (
  SELECT player_id, len, streak_start, streak_end,
    row_number() OVER (PARTITION BY player_id ORDER BY len DESC, start_rn ASC) AS k
  FROM runs)
SELECT p.player_id, coalesce(b.len, 0)::INTEGER AS longest_streak, b.streak_start, b.streak_end
FROM (SELECT DISTINCT player_id FROM player_match) p
LEFT JOIN best b ON b.player_id = p.player_id AND b.k = 1
