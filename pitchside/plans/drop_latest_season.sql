-- Stored rows left after deleting the greatest season.
SELECT * FROM player_match
WHERE season IS NULL OR season <> (SELECT max(season) FROM player_match)
