-- Shots and goals before period 5 charged to the opposing goalie.
WITH ev AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, event_index ORDER BY game_id) = 1),
charged AS (
  SELECT game_id, event_index, event_type, {{name:raw}} AS goalie FROM (
    SELECT game_id, event_index, event_type,
           CASE WHEN event_team = home_team THEN away_goalie
                WHEN event_team <> home_team THEN home_goalie END AS raw
    FROM ev WHERE event_type IN ('SHOT', 'GOAL') AND game_period < 5)),
saves AS (
  SELECT game_id, goalie, count(*) FILTER (WHERE event_type = 'SHOT') AS sv,
         count(*) FILTER (WHERE event_type = 'GOAL') AS ga
  FROM charged WHERE goalie IS NOT NULL GROUP BY game_id, goalie),
gbox AS (
  SELECT DISTINCT {{name:player}} AS goalie, team, opponent, game_id, is_home
  FROM (SELECT DISTINCT * FROM box_scores) WHERE position = 'G'),
ends AS (
  SELECT game_id, arg_min(game_period, event_index) AS last_period
  FROM ev WHERE event_type = 'GEND' GROUP BY game_id),
info AS (SELECT * FROM game_info QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1)
SELECT game_id, event_index, event_type, goalie FROM charged
