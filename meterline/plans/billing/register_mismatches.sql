WITH usage AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, calling_party_imsi, calling_party_number,
        main_offering_id, be_id, start_date, total_flux, debit_amount
    FROM accepted
    WHERE re_rating_times = 0 AND start_date IS NOT NULL),
judged AS (
    SELECT u.*,
        CASE WHEN s.subscription_id IS NULL THEN 'unregistered'
            WHEN s.calling_party_number != u.calling_party_number THEN 'calling_party_number'
            WHEN s.main_offering_id != u.main_offering_id THEN 'main_offering_id'
            WHEN s.be_id != u.be_id THEN 'be_id' END AS finding
    FROM usage AS u LEFT JOIN typed_register AS s
        ON s.calling_party_imsi = u.calling_party_imsi
        AND valid_from <= start_date AND (valid_to IS NULL OR start_date < valid_to)
    QUALIFY 1 = row_number()
        OVER (PARTITION BY row_no ORDER BY valid_from DESC, subscription_id DESC))
SELECT calling_party_imsi, finding, count(*) AS record_count,
    coalesce(sum(total_flux), 0) AS total_flux, coalesce(sum(debit_amount), 0) AS debit_amount,
    min(start_date) AS first_start, max(start_date) AS last_start
FROM judged
WHERE finding IS NOT NULL
GROUP BY ALL
