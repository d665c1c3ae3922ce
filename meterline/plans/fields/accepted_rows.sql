SELECT * EXCLUDE (raw_filename) FROM accepted
