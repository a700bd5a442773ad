-- Substring flags of each salary row's roster position.
SELECT file_name, id, contains(roster_position, 'C') AS c, contains(roster_position, 'W') AS w,
       contains(roster_position, 'D') AS d, contains(roster_position, 'G') AS g,
       contains(roster_position, 'UTIL') AS util
FROM salary_files
