SELECT file_path, regexp_full_match(file_path, '[^/]+/[^/._][^/]*\.add') AS is_input,
    count(*) FILTER (fields IS NULL) AS blank_lines,
    count(*) FILTER (fields < 416) AS short_lines,
    count(*) FILTER (fields IN (416, 417)) AS whole_lines,
    count(*) FILTER (fields > 417) AS long_lines,
    min(fields) AS min_fields, max(fields) AS max_fields
FROM (
    SELECT file_path,
        CASE WHEN NOT regexp_full_match(line, '[\s\v]*')
            THEN len(regexp_extract_all(line || '|', '("[^"]*"|[^|]*)\|'))::INT END AS fields
    FROM cdr_lines)
GROUP BY ALL
