SELECT *
FROM (
    SELECT raw_filename, cdr_id, cdr_sub_id, re_rating_times,
        coalesce(debit_amount, 0) AS debit_amount,
        coalesce(list_sum([*COLUMNS('^chg_balance_\d')]), 0) AS slot_debit,
        coalesce(list_sum([debit_from_prepaid, debit_from_postpaid]), 0) AS split_debit,
        coalesce(free_unit_amount_of_flux, 0) AS free_flux,
        coalesce(list_sum([*COLUMNS('^chg_amount_\d')]), 0) AS slot_free_flux
    FROM accepted)
WHERE NOT (slot_debit = debit_amount AND split_debit = debit_amount AND slot_free_flux = free_flux)
