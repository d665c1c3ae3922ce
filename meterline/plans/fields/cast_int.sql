SELECT cdr_id, bill_cycle_id, calling_roam_info FROM typed
