-- Total points of each team's players in each match.
SELECT team, match_date, opp, venue, count(*) AS n_players, sum(fpts) AS total_fpts
FROM player_match GROUP BY team, match_date, opp, venue
