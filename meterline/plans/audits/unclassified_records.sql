SELECT raw_filename, cdr_id, cdr_sub_id, start_time_of_billcycle, calling_party_imsi,
    calling_party_number, main_offering_id, rating_group, be_id, first_unreadable
FROM history
WHERE verdict = 'unclassified'
