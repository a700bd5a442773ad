-- Box-score rows labelled goalie or skater.
SELECT {{name:player}} AS player, game_id, team, position,
       CASE WHEN position = 'G' THEN 'goalie' ELSE 'skater' END AS role
FROM (SELECT DISTINCT * FROM box_scores) WHERE position IS NOT NULL
