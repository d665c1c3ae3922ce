SELECT billing_month, country_code, network_code, count(*) AS record_count,
    count(DISTINCT calling_party_imsi) AS sim_count,
    count(DISTINCT session_id) FILTER (session_id != '') AS session_count,
    coalesce(sum(total_flux), 0) AS total_flux
FROM (
    SELECT DISTINCT billing_month, calling_roam_country_code AS country_code,
        calling_roam_network_code AS network_code,
        cdr_id, cdr_sub_id, calling_party_imsi, session_id, total_flux
    FROM accepted
    WHERE roam_state != 0)
GROUP BY ALL
