WITH files AS (
    SELECT coalesce(file_path, filename) AS file_path, modified_at, size_bytes,
        count(DISTINCT load_date) AS load_count, min(load_date) AS first_load
    FROM listing FULL JOIN manifest ON file_path = filename
    GROUP BY ALL)
SELECT file_path,
    CASE WHEN modified_at IS NULL THEN 'gone'
        WHEN load_count > 1 THEN 'loaded_again'
        WHEN load_count = 1 THEN 'loaded'
        WHEN NOT regexp_full_match(file_path, '[^/]+/[^/._][^/]*\.add') THEN 'ignored'
        WHEN size_bytes = 0 THEN 'empty'
        ELSE 'pending' END AS file_status,
    load_count, first_load,
    floor((epoch_us(first_load) - epoch_us(modified_at)) / 1e6)::BIGINT AS wait_seconds
FROM files
