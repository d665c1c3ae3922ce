WITH marked AS (
    SELECT calling_party_imsi, start_date, end_date, total_flux,
        start_date > INTERVAL 900 SECONDS + max(end_date) OVER (
            PARTITION BY calling_party_imsi ORDER BY start_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS begins
    FROM accepted
    WHERE re_rating_times = 0 AND start_date <= end_date)
SELECT calling_party_imsi, min(start_date) AS period_start, max(end_date) AS period_end,
    count(*) AS record_count, coalesce(sum(total_flux), 0) AS total_flux
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY calling_party_imsi ORDER BY start_date) AS period_no
    FROM marked)
GROUP BY calling_party_imsi, period_no
