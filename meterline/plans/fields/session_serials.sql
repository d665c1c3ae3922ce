SELECT cdr_id, session_id, session_id_serial_1, session_id_serial_2, session_id_serial_3 FROM typed
