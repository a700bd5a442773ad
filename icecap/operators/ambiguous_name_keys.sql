-- Name keys shared by several ids priced above 2,500 in a slate.
WITH c AS ({{sql:clean_salaries}})
SELECT slate_id, first, last7, count(DISTINCT id) AS n FROM (
  SELECT slate_id, id, nullif(regexp_extract(name, '[\p{L}\p{N}_]'), '') AS first, substring(trim(nullif(regexp_extract(name, '\s[\p{L}\p{N}_]+ ?''?[\p{L}\p{N}_]*'), '')), 1, 7) AS last7 FROM c WHERE salary > 2500)
GROUP BY slate_id, first, last7 HAVING count(DISTINCT id) > 1
