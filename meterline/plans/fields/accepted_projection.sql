SELECT * EXCLUDE (raw_filename, verdict) FROM typed
