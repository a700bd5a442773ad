-- Regular-season games of an unbounded load window that have no result row.
SELECT game_id, season, session FROM schedule s
WHERE session = 'R' AND NOT EXISTS (SELECT 1 FROM game_info i WHERE i.game_id = s.game_id)
