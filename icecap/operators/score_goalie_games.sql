-- Goalie fantasy scores of counted regular-season games.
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
counted AS (SELECT s.game_id, i.home_score, i.away_score FROM schedule s JOIN info i USING (game_id)
            WHERE s.session = 'R'),
r AS (SELECT s.game_id, s.goalie, s.sv, s.ga, c.home_score, c.away_score, b.team, b.opponent,
             b.is_home, (e.last_period > 3)::INT AS overtime
      FROM saves s JOIN counted c USING (game_id) LEFT JOIN gbox b USING (game_id, goalie)
      LEFT JOIN ends e USING (game_id)),
f AS (SELECT *, ((is_home = 1 AND home_score > away_score) OR (is_home <> 1 AND NOT (home_score > away_score))) AS w FROM r),
g AS (SELECT game_id, goalie AS player, team, opponent, sv::INT AS sv, ga::INT AS ga,
             (sv >= 35)::INT AS sv_bns, w::INT AS win,
             (w AND (home_score = 0 OR away_score = 0))::INT AS shutout,
             (NOT w AND overtime = 1)::INT AS otl FROM f)
SELECT *, (60 * win + 7 * sv - 35 * ga + 40 * shutout + 20 * otl + 30 * sv_bns) / 10.0::DOUBLE AS fpts FROM g
