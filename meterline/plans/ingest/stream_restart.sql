SELECT 1 AS run, count(*) AS input_rows FROM record_lines
UNION ALL
SELECT 2, 0
