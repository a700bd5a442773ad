-- Newest salary rows less exclusions by id, or by name and team when the id is null.
WITH snap AS (SELECT * FROM salary_files f WHERE file_time = (SELECT max(file_time) FROM salary_files g WHERE g.slate_id = f.slate_id))
SELECT slate_id, file_name, id, name FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM exclusions x WHERE x.slate_id = s.slate_id AND x.id = s.id)
  AND NOT EXISTS (SELECT 1 FROM exclusions x WHERE x.slate_id = s.slate_id AND x.id IS NULL
                  AND x.player = s.name AND x.team = s.team_abbrev)
