-- Win, shutout and overtime-loss flags of goalies with a side and a result.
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
info AS (SELECT * FROM game_info QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1),
outcomes AS (
  SELECT game_id, goalie, is_home, w::INT AS win,
         (w AND (home_score = 0 OR away_score = 0))::INT AS shutout,
         (NOT w AND overtime = 1)::INT AS otl
  FROM (SELECT s.game_id, s.goalie, b.is_home, r.home_score, r.away_score,
               (e.last_period > 3)::INT AS overtime,
               ((b.is_home = 1 AND r.home_score > r.away_score)
                OR (b.is_home <> 1 AND NOT (r.home_score > r.away_score))) AS w
        FROM saves s JOIN gbox b USING (game_id, goalie)
        JOIN (SELECT i.* FROM info i JOIN schedule USING (game_id)) r USING (game_id)
        LEFT JOIN ends e USING (game_id))),
points AS (
  SELECT o.game_id, o.goalie,
         (60 * win + 7 * sv - 35 * ga + 40 * shutout + 20 * otl + 30 * (sv >= 35)::INT) / 10.0::DOUBLE AS fpts
  FROM outcomes o JOIN saves s USING (game_id, goalie))
SELECT game_id, goalie, is_home, win, shutout, otl FROM outcomes
