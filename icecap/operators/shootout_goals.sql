-- Shootout goals per scorer and regular-season game.
WITH ev AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, event_index ORDER BY game_id) = 1)
SELECT game_id, player, count(*) AS sog FROM (
  SELECT game_id, {{name:event_player_1}} AS player FROM ev
  WHERE event_type = 'GOAL' AND game_period = 5 AND session = 'R')
WHERE player IS NOT NULL GROUP BY game_id, player
