-- One row per set of rows equal in every column but id: the smallest id.
SELECT min(id) AS id, player_id, season, player, pos, match_date, team, opp, venue, score, minutes, fpts, ghost_fpts, adjusted_fpts, adjusted_ghost_fpts, goals, assists, clean_sheets, s, sot, kp, cos, acnc, tkw, interceptions, bs, clr, aer, dis, erg, yc, rc, pkm, pkd, og, gao
FROM player_match
GROUP BY player_id, season, player, pos, match_date, team, opp, venue, score, minutes, fpts, ghost_fpts, adjusted_fpts, adjusted_ghost_fpts, goals, assists, clean_sheets, s, sot, kp, cos, acnc, tkw, interceptions, bs, clr, aer, dis, erg, yc, rc, pkm, pkd, og, gao
