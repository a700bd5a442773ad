-- Newest salary file per slate, typed and flagged, excluded ids removed.
WITH snap AS (SELECT * FROM salary_files f WHERE file_time = (SELECT max(file_time) FROM salary_files g WHERE g.slate_id = f.slate_id)),
kept AS (SELECT * FROM snap s WHERE NOT EXISTS (
           SELECT 1 FROM exclusions x WHERE x.id IS NOT NULL AND x.slate_id = s.slate_id AND x.id = s.id)),
t AS (SELECT *, nullif(regexp_extract(game_info, '[\p{L}\p{N}_]+@[\p{L}\p{N}_]+'), '') AS teams FROM kept),
u AS (SELECT *, split_part(teams, '@', 1) AS away, split_part(teams, '@', 2) AS home FROM t)
SELECT slate_id, id, name, roster_position, trunc(salary)::INT AS salary, team_abbrev AS team,
       CASE WHEN team_abbrev = home THEN away WHEN team_abbrev <> home THEN home END AS opp,
       contains(roster_position, 'C') AS c, contains(roster_position, 'W') AS w,
       contains(roster_position, 'D') AS d, contains(roster_position, 'G') AS g,
       contains(roster_position, 'UTIL') AS util, avg_points_per_game AS dk_pts
FROM u
