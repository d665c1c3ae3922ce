SELECT $typed(cdr_id) AS cdr_id,
    string_split(raw_filename, '/')[-1] AS filename,
    regexp_extract(cdr_records.filename, '/([^/]*)$', 1) AS upstream_name
FROM cdr_records
