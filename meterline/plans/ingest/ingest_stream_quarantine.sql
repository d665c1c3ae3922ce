SELECT cdr_id, $raw_fields[1:416] AS raw_fields, filename, load_processing_timestamp,
    load_processing_hour, error_type, load_error_date
FROM landed_labelled
WHERE verdict = 'rejected'
