SELECT unnest(['parquet', 'table']) AS sink, dataset, row_count
FROM (
    SELECT verdict AS dataset, count(*) AS row_count
    FROM landed WHERE verdict != 'unclassified' GROUP BY ALL
    UNION ALL
    SELECT 'manifest', count(DISTINCT file_path) FROM record_lines HAVING count(*) > 0)
