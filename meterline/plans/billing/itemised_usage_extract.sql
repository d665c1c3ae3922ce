SELECT DISTINCT request_id, cdr_id, cdr_sub_id, re_rating_times, start_date, rating_group, total_flux,
    debit_amount
FROM accepted JOIN requests USING (calling_party_number)
WHERE request_kind = 'itemise' AND start_date IS NOT NULL
    AND (period_start IS NULL OR period_start <= start_date)
    AND (period_end IS NULL OR start_date < period_end)
