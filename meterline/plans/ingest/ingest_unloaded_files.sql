SELECT raw_filename AS file_path,
    count(*) FILTER (verdict = 'accepted') AS accepted_rows,
    count(*) FILTER (verdict = 'rejected') AS rejected_rows,
    count(*) FILTER (verdict = 'unclassified') AS unclassified_rows,
    TIMESTAMP '2024-03-11 03:15:00' AS load_date
FROM landed
WHERE raw_filename NOT IN (SELECT filename FROM manifest)
GROUP BY 1
