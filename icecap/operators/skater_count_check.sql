-- Skater rows minus 40 per counted regular-season game.
WITH sk AS ({{sql:score_skater_games}}),
info AS (SELECT DISTINCT game_id FROM game_info),
n AS (SELECT count(*) AS games FROM schedule WHERE session = 'R' AND game_id IN (SELECT game_id FROM info))
SELECT (SELECT count(*) FROM sk) AS skater_rows, games, (SELECT count(*) FROM sk) - games * 40 AS diff FROM n
