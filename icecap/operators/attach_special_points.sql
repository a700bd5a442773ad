-- Skater rows with shootout goals and shorthanded points, zero when none.
WITH sk AS (SELECT {{name:player}} AS player, game_id, team
            FROM (SELECT DISTINCT * FROM box_scores) WHERE position IS NOT NULL AND position <> 'G'),
so AS ({{sql:shootout_goals}}),
sh AS ({{sql:shorthanded_points}})
SELECT sk.player, sk.game_id, sk.team, coalesce(so.sog, 0) AS sog, coalesce(sh.shp, 0) AS shp
FROM sk LEFT JOIN so USING (game_id, player) LEFT JOIN sh USING (game_id, player)
