SELECT file_path, len(content) AS record_count,
    min(file_path) OVER (PARTITION BY content) AS original_path,
    count(*) OVER (PARTITION BY content) AS copy_count,
    file_path != original_path AS is_resent
FROM (SELECT file_path, list(line ORDER BY line_no) AS content FROM record_lines GROUP BY ALL)
