-- Player/team/date groups stored more than once and their number of distinct versions.
WITH v AS (
  SELECT player_id, season, player, pos, match_date, team, opp, venue, score, minutes, fpts, ghost_fpts, adjusted_fpts, adjusted_ghost_fpts, goals, assists, clean_sheets, s, sot, kp, cos, acnc, tkw, interceptions, bs, clr, aer, dis, erg, yc, rc, pkm, pkd, og, gao, count(*) AS copies, min(id) AS min_id, max(id) AS max_id
  FROM player_match
  GROUP BY player_id, season, player, pos, match_date, team, opp, venue, score, minutes, fpts, ghost_fpts, adjusted_fpts, adjusted_ghost_fpts, goals, assists, clean_sheets, s, sot, kp, cos, acnc, tkw, interceptions, bs, clr, aer, dis, erg, yc, rc, pkm, pkd, og, gao)
SELECT player_id, match_date, team, sum(copies)::BIGINT AS n_rows, count(*) AS n_variants,
  min(min_id) AS min_id, max(max_id) AS max_id
FROM v GROUP BY player_id, match_date, team HAVING sum(copies) > 1
