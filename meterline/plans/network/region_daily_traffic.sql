WITH home AS (
    SELECT coalesce(eci::BIGINT, $short_cell_number) AS cell, cust_local_start_date::DATE AS local_day,
        rat_type, calling_party_imsi, up_flux, down_flux
    FROM accepted
    WHERE re_rating_times = 0 AND roam_state = 0)
SELECT local_day, region_name, rat_type, count(*) AS record_count, count(*) - count(enodeb) AS unlisted_rows,
    count(DISTINCT calling_party_imsi) AS sim_count,
    coalesce(sum(up_flux), 0) AS up_flux, coalesce(sum(down_flux), 0) AS down_flux
FROM home LEFT JOIN radio_sites
    ON enodeb = CASE WHEN cell BETWEEN 0 AND 268435455 THEN (cell // 256)::TEXT END
GROUP BY ALL
