SELECT cdr_id, start_time_of_billcycle, prefix_ok FROM history
