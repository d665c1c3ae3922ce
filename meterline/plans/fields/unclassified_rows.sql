SELECT * EXCLUDE (error_type, prefix_ok, verdict) FROM history WHERE verdict = 'unclassified'
