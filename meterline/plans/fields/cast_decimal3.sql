SELECT cdr_id, re_rating_times FROM typed
