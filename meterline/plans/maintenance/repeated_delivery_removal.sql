SELECT $typed(cdr_id) AS cdr_id,
    $typed(cdr_sub_id) AS cdr_sub_id,
    $typed(re_rating_times) AS re_rating_times,
    $typed(debit_amount) AS debit_amount,
    $typed(total_flux) AS total_flux,
    copy_count, file_count, first_file
FROM (
    SELECT * EXCLUDE (raw_filename), count(*) AS copy_count,
        count(DISTINCT raw_filename) AS file_count, min(raw_filename) AS first_file
    FROM history
    WHERE verdict = 'accepted'
    GROUP BY ALL)
