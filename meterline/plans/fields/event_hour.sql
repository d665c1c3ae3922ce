SELECT cdr_id, event_hour FROM typed
