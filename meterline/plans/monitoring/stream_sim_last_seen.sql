SELECT calling_party_imsi, min(end_date) OVER (PARTITION BY calling_party_imsi) AS first_seen,
    end_date AS last_seen, calling_cell_id, imei_str, main_offering_id
FROM accepted
WHERE end_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY calling_party_imsi
    ORDER BY end_date DESC, calling_cell_id DESC NULLS LAST, imei_str DESC NULLS LAST,
        main_offering_id DESC) = 1
