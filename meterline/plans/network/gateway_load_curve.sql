WITH quarters AS (
    SELECT main_node, total_flux, start_date, end_date,
        unnest(range(time_bucket(INTERVAL 15 MINUTES, start_date), end_date, INTERVAL 15 MINUTES))
            AS quarter_start
    FROM accepted
    WHERE re_rating_times = 0 AND total_flux > 0 AND epoch(end_date) - epoch(start_date) BETWEEN 1 AND 86400)
SELECT main_node, quarter_start, count(*) AS record_count,
    sum(total_flux::DOUBLE
        * epoch(least(end_date, quarter_start + INTERVAL 15 MINUTES) - greatest(start_date, quarter_start))
        / epoch(end_date - start_date)) AS byte_load
FROM quarters
GROUP BY ALL
