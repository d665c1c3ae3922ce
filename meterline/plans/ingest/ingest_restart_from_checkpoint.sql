SELECT string_split(raw_filename, '/')[-1] AS filename,
    CASE WHEN modified_at < TIMESTAMP '2024-03-09 12:00:00' THEN 2024030912 ELSE 2024031103 END
        AS load_hour,
    count(*) FILTER (verdict = 'accepted') AS accepted_rows,
    count(*) FILTER (verdict = 'rejected') AS rejected_rows,
    count(DISTINCT raw_filename) AS manifest_rows
FROM landed LEFT JOIN listing ON raw_filename = file_path
GROUP BY 1, 2
