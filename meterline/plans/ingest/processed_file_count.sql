SELECT count(DISTINCT raw_filename) AS file_count FROM cdr_records
