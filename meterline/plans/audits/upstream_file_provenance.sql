SELECT *, count(*) OVER (PARTITION BY upstream_name) AS delivered_files
FROM (
    SELECT raw_filename, regexp_extract(filename, '/([^/]*)$', 1) AS upstream_name,
        count(*) AS record_count, count(*) FILTER (verdict = 'accepted') AS accepted_rows
    FROM history
    GROUP BY ALL)
