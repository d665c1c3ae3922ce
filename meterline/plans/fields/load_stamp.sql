SELECT cdr_id, load_processing_timestamp, load_processing_hour, 2024031103 AS load_error_date
FROM typed
