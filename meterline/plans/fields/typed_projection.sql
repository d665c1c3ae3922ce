SELECT * EXCLUDE (raw_filename, verdict, main_node, session_id_serial_1, session_id_serial_2,
    session_id_serial_3, tai, mcc_tai, mnc_tai, tac, ecgi, mcc_ecgi, mnc_ecgi, eci, enodeb, cell_id,
    imei_str, billing_month, event_hour, load_processing_timestamp, load_processing_hour)
FROM typed
