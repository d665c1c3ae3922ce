SELECT billing_month, calling_party_number, count(*) AS record_count,
    count(*) FILTER (re_rating_times > 0) AS rerated_count,
    coalesce(sum(total_flux), 0) AS total_flux,
    coalesce(sum(debit_amount), 0) AS debit_amount,
    coalesce(sum(total_tax), 0) AS total_tax
FROM (
    SELECT * FROM accepted
    QUALIFY cdr_id IS NULL OR cdr_sub_id IS NULL OR row_number() OVER (
        PARTITION BY cdr_id, cdr_sub_id
        ORDER BY re_rating_times DESC NULLS LAST, create_date DESC NULLS LAST,
            debit_amount DESC NULLS LAST, total_flux DESC NULLS LAST, total_tax DESC NULLS LAST,
            billing_month DESC NULLS LAST, calling_party_number DESC) = 1)
GROUP BY ALL
