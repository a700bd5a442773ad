-- Points of credited players on shorthanded goals.
WITH ev AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, event_index ORDER BY game_id) = 1)
SELECT game_id, player, count(*) AS shp FROM (
  SELECT game_id, {{name:p}} AS player
  FROM ev, unnest([event_player_1, event_player_2, event_player_3]) AS u(p)
  WHERE event_type = 'GOAL' AND game_strength_state IN ('4v5', '3v5', '3v4'))
WHERE player IS NOT NULL GROUP BY game_id, player
