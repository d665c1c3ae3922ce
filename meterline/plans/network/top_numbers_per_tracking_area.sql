SELECT tai,
    row_number() OVER (PARTITION BY tai ORDER BY total_flux DESC, calling_party_number)::INT AS usage_rank,
    calling_party_number, total_flux, total_flux / sum(total_flux) OVER (PARTITION BY tai) AS area_share
FROM (
    SELECT tai, calling_party_number, sum(total_flux) AS total_flux
    FROM accepted
    WHERE re_rating_times = 0 AND total_flux > 0 AND length(calling_cell_id) = 32
    GROUP BY ALL)
QUALIFY usage_rank <= 10
