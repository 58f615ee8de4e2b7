-- Count and means of every comparable-match group at the four back-off grains.
SELECT 'sq1' AS tier, season, opp, pos, venue, count(*) AS n,
       avg(fpts) AS avg_fpts, avg(ghost_fpts) AS avg_ghost_fpts
FROM player_match GROUP BY season, opp, pos, venue
UNION ALL
SELECT 'sq2', season, opp, pos, NULL, count(*), avg(fpts), avg(ghost_fpts)
FROM player_match GROUP BY season, opp, pos
UNION ALL
SELECT 'sq3', season, opp, NULL, NULL, count(*), avg(fpts), avg(ghost_fpts)
FROM player_match GROUP BY season, opp
UNION ALL
SELECT 'sq4', NULL, opp, NULL, NULL, count(*), avg(fpts), avg(ghost_fpts)
FROM player_match GROUP BY opp
