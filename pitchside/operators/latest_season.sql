-- Greatest stored season label.
SELECT max(season) AS season FROM player_match
