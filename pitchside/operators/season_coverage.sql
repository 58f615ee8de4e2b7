-- Players, rows and teams per stored season.
SELECT season, count(DISTINCT player_id) AS n_players, count(*) AS n_rows, count(DISTINCT team) AS n_teams
FROM player_match GROUP BY season
