-- Points not owed to goals, assists or clean sheets, weighted by exact position.
SELECT id, pos, fpts,
  fpts - goals * CASE WHEN pos = 'D' THEN 10 ELSE 9 END
       - assists * CASE WHEN pos = 'D' THEN 8 ELSE 6 END
       - clean_sheets * CASE WHEN pos = 'D' THEN 6 WHEN pos = 'M' THEN 1 ELSE 0 END AS ghost_fpts
FROM player_match
