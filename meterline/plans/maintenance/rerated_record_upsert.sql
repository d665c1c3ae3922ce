WITH versions AS (
    SELECT cdr_id, cdr_sub_id, re_rating_times, create_date, debit_amount, total_flux, event_hour,
        true AS was_stored
    FROM accepted
    UNION ALL
    SELECT cdr_id, cdr_sub_id, re_rating_times, create_date, debit_amount, total_flux, event_hour, false
    FROM landed_accepted)
SELECT * EXCLUDE (was_stored),
    CASE WHEN was_stored THEN 'kept'
        WHEN bool_or(was_stored) OVER (PARTITION BY cdr_id, cdr_sub_id) THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM versions
WHERE cdr_id IS NOT NULL AND cdr_sub_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cdr_id, cdr_sub_id
    ORDER BY re_rating_times DESC NULLS LAST, create_date DESC NULLS LAST, debit_amount DESC NULLS LAST,
        total_flux DESC NULLS LAST, event_hour DESC NULLS LAST, was_stored DESC) = 1
