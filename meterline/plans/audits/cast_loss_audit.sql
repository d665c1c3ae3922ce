SELECT raw_filename, cdr_id, field_name, declared_type, raw_value
FROM history_values
WHERE verdict = 'accepted' AND is_unreadable
