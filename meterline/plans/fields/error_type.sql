SELECT cdr_id, error_type FROM history
