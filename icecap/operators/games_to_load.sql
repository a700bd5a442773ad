-- Regular-season games of an unbounded load window.
SELECT game_id, season, session, est_date FROM schedule WHERE session = 'R'
