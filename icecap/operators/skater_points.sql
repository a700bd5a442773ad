-- Skater points from the row's own counts.
SELECT {{name:player}} AS player, game_id, team,
       (85 * g + 50 * a + 15 * s + 13 * bs + 30 * (g >= 3)::INT + 30 * (s >= 5)::INT + 30 * (bs >= 3)::INT + 30 * ((g + a) >= 3)::INT) / 10.0::DOUBLE AS fpts
FROM (SELECT DISTINCT * FROM box_scores) WHERE position IS NOT NULL AND position <> 'G'
