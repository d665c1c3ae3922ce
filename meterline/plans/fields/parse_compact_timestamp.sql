SELECT cdr_id, create_date, start_date, end_date, cust_local_start_date, cust_local_end_date,
    timestamp_of_sgsn, charging_time, start_timestamp, stop_timestamp, start_time_of_billcycle
FROM typed
