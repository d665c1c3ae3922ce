SELECT verdict AS dataset, filename, CASE WHEN verdict = 'accepted' THEN event_hour END AS event_hour,
    count(*) AS row_count
FROM landed_typed
WHERE verdict != 'unclassified'
GROUP BY 1, 2, 3
UNION ALL
SELECT 'manifest', string_split(file_path, '/')[-1], NULL, count(DISTINCT file_path)
FROM record_lines
GROUP BY 2
