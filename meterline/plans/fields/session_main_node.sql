SELECT cdr_id, session_id, main_node FROM typed
