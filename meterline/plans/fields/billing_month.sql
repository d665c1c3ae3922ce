SELECT cdr_id, billing_month FROM typed
