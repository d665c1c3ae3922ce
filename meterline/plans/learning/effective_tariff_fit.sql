WITH points AS (
    SELECT main_offering_id, rating_group,
        (rate_usage - free_unit_amount_of_flux)::DOUBLE / 1048576 AS x, debit_amount::DOUBLE AS y
    FROM accepted
    WHERE re_rating_times = 0 AND roam_state = 0 AND x > 0 AND y >= 0),
prices AS (
    SELECT main_offering_id, rating_group, sum(x * y) / sum(x * x) AS price_per_mb FROM points GROUP BY ALL)
SELECT main_offering_id, rating_group, count(*) AS record_count, price_per_mb,
    count(*) FILTER (abs(y - price_per_mb * x) > 1.5 + price_per_mb * x / 4) AS off_tariff_rows
FROM points JOIN prices USING (main_offering_id, rating_group)
GROUP BY ALL
