-- Display spelling of every distinct raw box-score name.
SELECT raw, {{name:raw}} AS player FROM (SELECT DISTINCT player AS raw FROM box_scores)
