WITH hours AS (
    SELECT coalesce(eci::BIGINT, $short_cell_number) AS cell,
        cust_local_start_date::DATE AS local_day, hour(cust_local_start_date)::INT AS at_hour,
        sum(total_flux) AS bytes, count(DISTINCT calling_party_imsi) AS sims
    FROM accepted
    WHERE re_rating_times = 0 AND roam_state = 0 AND total_flux > 0 AND cust_local_start_date IS NOT NULL
    GROUP BY ALL)
SELECT (cell // 256)::INT AS enodeb, (cell % 256)::SMALLINT AS cell_id, local_day,
    sum(bytes) OVER (PARTITION BY cell, local_day) AS day_bytes,
    at_hour AS busy_hour, bytes AS busy_bytes, sims AS busy_sims
FROM hours
WHERE cell BETWEEN 0 AND 268435455
QUALIFY row_number() OVER (PARTITION BY cell, local_day ORDER BY bytes DESC, at_hour) = 1
