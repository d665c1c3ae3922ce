WITH rejects AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, raw_filename, cdr_id, start_time_of_billcycle, rating_group,
        calling_party_imsi, calling_party_number, main_offering_id, be_id,
        $typed(start_date) AS moment
    FROM history
    WHERE verdict = 'rejected'),
chosen AS (
    SELECT r.row_no, s.*
    FROM rejects AS r JOIN register AS s
        ON s.valid_from <= moment AND (s.valid_to IS NULL OR moment < s.valid_to)
        AND CASE WHEN r.calling_party_imsi != '' THEN r.calling_party_imsi = s.calling_party_imsi
            ELSE nullif(r.calling_party_number, '') = s.calling_party_number END
    QUALIFY count(DISTINCT s.calling_party_imsi) OVER (PARTITION BY r.row_no) <= 1
        AND row_number() OVER (PARTITION BY r.row_no ORDER BY valid_from DESC, subscription_id DESC) = 1),
mended AS (
    SELECT raw_filename, cdr_id, subscription_id, start_time_of_billcycle, rating_group,
        coalesce(nullif(r.calling_party_imsi, ''), c.calling_party_imsi, r.calling_party_imsi)
            AS calling_party_imsi,
        coalesce(nullif(r.calling_party_number, ''), c.calling_party_number, r.calling_party_number)
            AS calling_party_number,
        coalesce(nullif(r.main_offering_id, ''), c.main_offering_id, r.main_offering_id)
            AS main_offering_id,
        coalesce(nullif(r.be_id, ''), c.be_id, r.be_id) AS be_id
    FROM rejects AS r LEFT JOIN chosen AS c USING (row_no))
SELECT * EXCLUDE (start_time_of_billcycle, rating_group), $mandatory_fields_are_readable AS now_accepted
FROM mended
