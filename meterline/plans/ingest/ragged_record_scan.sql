SELECT raw_filename, cdr_id, list_count($raw_fields)::INT AS filled_fields, filename FROM landed_raw
