-- Box-score rows with the four bonus flags.
SELECT {{name:player}} AS player, game_id, team, g, a, s, bs,
       (g >= 3)::INT AS hat, (s >= 5)::INT AS shots5, (bs >= 3)::INT AS blocks3,
       ((g + a) >= 3)::INT AS points3
FROM (SELECT DISTINCT * FROM box_scores)
