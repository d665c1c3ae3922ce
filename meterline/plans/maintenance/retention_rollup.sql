SELECT cust_local_start_date::DATE AS local_day, calling_party_number,
    CASE WHEN billing_month < 202403 THEN 'summary' ELSE 'detail' END AS held_as,
    count(*) AS record_count,
    coalesce(sum(total_flux), 0) AS total_flux, coalesce(sum(debit_amount), 0) AS debit_amount
FROM accepted
GROUP BY ALL
