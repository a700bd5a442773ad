-- Rows of each slate's newest salary file(s).
SELECT slate_id, file_name, file_time, id, name, salary FROM (SELECT * FROM salary_files f WHERE file_time = (SELECT max(file_time) FROM salary_files g WHERE g.slate_id = f.slate_id))
