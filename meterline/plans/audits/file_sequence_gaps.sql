WITH numbers AS (
    SELECT regexp_extract(file_path, '/data_([a-z0-9]+)_', 1) AS source_node,
        regexp_extract(file_path, '_([0-9]+)\.add$', 1)::BIGINT AS number
    FROM listing
    WHERE regexp_full_match(file_path, '[^/]+/data_[a-z0-9]+_[0-9]{1,18}\.add'))
SELECT source_node, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY source_node ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_files
FROM numbers
QUALIFY missing_files > 0
