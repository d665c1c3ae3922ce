SELECT event_hour, be_id, rating_group, count(*) AS record_count, coalesce(sum(up_flux), 0) AS up_flux,
    coalesce(sum(down_flux), 0) AS down_flux, coalesce(sum(debit_amount), 0) AS debit_amount
FROM landed_accepted
WHERE re_rating_times = 0
GROUP BY ALL
