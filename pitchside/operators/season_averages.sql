-- Mean points and ghost points per season; NULL season is its own group.
SELECT season, count(*) AS n_rows, avg(fpts) AS avg_fpts, avg(ghost_fpts) AS avg_ghost_fpts
FROM player_match
GROUP BY season
