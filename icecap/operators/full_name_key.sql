-- Initial and surname prefix of every distinct salary name.
SELECT name, nullif(regexp_extract(name, '[\p{L}\p{N}_]'), '') AS first, substring(trim(nullif(regexp_extract(name, '\s[\p{L}\p{N}_]+ ?''?[\p{L}\p{N}_]*'), '')), 1, 7) AS last7 FROM (SELECT DISTINCT name FROM salary_files)
