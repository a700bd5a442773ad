-- Site spelling of every distinct display name of the box scores.
WITH n AS (SELECT DISTINCT {{name:player}} AS player FROM box_scores),
a AS (SELECT DISTINCT player, dk_name FROM name_aliases)
SELECT n.player, coalesce(a.dk_name, n.player) AS resolved FROM n LEFT JOIN a ON a.player = n.player
