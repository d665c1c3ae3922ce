SELECT cdr_id, calling_cell_id, ecgi, mcc_ecgi, mnc_ecgi, eci FROM typed
