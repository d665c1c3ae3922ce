SELECT cdr_id, raw_filename FROM landed_raw
