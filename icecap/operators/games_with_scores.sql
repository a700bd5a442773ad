-- Scheduled games with their latest result row.
WITH info AS (SELECT * FROM game_info QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1)
SELECT s.game_id, s.season, s.session, s.est_time_convert AS game_time, s.est_date AS game_date,
       i.home_score, i.away_score, i.attendance
FROM schedule s JOIN info i USING (game_id)
