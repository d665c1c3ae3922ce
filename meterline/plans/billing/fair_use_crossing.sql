WITH volumes AS (
    SELECT *, sum(total_flux) OVER (
        PARTITION BY calling_party_number, start_time_of_billcycle ORDER BY end_date) AS volume
    FROM (
        SELECT DISTINCT cdr_id, cdr_sub_id, calling_party_number, start_time_of_billcycle, end_date,
            total_flux
        FROM accepted
        WHERE end_date IS NOT NULL AND total_flux > 0)),
beyond AS (
    SELECT *, min(end_date) OVER (PARTITION BY calling_party_number, start_time_of_billcycle) AS crossed_at
    FROM volumes
    WHERE volume >= 1073741824)
SELECT calling_party_number, start_time_of_billcycle, crossed_at,
    max(volume) FILTER (end_date = crossed_at) AS bytes_at_crossing,
    count(*) FILTER (end_date > crossed_at) AS records_after,
    coalesce(sum(total_flux) FILTER (end_date > crossed_at), 0) AS bytes_after
FROM beyond
GROUP BY ALL
