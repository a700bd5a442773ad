-- Away, home and opponent of each salary row.
WITH m AS (SELECT file_name, id, team_abbrev, nullif(regexp_extract(game_info, '[\p{L}\p{N}_]+@[\p{L}\p{N}_]+'), '') AS teams FROM salary_files),
t AS (SELECT *, split_part(teams, '@', 1) AS away, split_part(teams, '@', 2) AS home FROM m)
SELECT file_name, id, away, home,
       CASE WHEN team_abbrev = home THEN away WHEN team_abbrev <> home THEN home END AS opp
FROM t
