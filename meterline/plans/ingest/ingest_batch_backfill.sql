SELECT cdr_id,
    $typed_fields[1:416] AS typed_fields,
    [main_node, session_id_serial_1, session_id_serial_2, session_id_serial_3] AS session_parts,
    [tai, mcc_tai::TEXT, mnc_tai::TEXT, tac, ecgi, mcc_ecgi::TEXT, mnc_ecgi::TEXT, eci::TEXT]
        AS cell_parts,
    enodeb, cell_id, filename, load_processing_timestamp, load_processing_hour, imei_str,
    billing_month, event_hour
FROM accepted
