SELECT cdr_id, calling_cell_id, tai, mcc_tai, mnc_tai, tac FROM typed
