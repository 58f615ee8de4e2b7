-- Player names linked to two or more player ids.
SELECT player, count(DISTINCT player_id) AS n_ids, list_sort(list(DISTINCT player_id)) AS player_ids
FROM player_match WHERE player IS NOT NULL
GROUP BY player HAVING count(DISTINCT player_id) >= 2
