SELECT count(*) - count(nullif(COLUMNS(['start_time_of_billcycle', 'calling_party_imsi',
    'calling_party_number', 'main_offering_id', 'rating_group', 'be_id']), '')) AS "\0"
FROM cdr_records
