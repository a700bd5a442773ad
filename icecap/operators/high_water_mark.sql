-- Latest date of a counted regular-season game that has skater rows.
SELECT max(est_date) AS mark FROM schedule s
WHERE session = 'R'
  AND EXISTS (SELECT 1 FROM game_info i WHERE i.game_id = s.game_id)
  AND EXISTS (SELECT 1 FROM box_scores b WHERE b.game_id = s.game_id
              AND b.position IS NOT NULL AND b.position <> 'G')
