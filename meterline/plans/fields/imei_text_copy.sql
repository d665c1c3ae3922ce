SELECT cdr_id, imei, imei_str FROM typed
