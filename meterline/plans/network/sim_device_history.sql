WITH sightings AS (
    SELECT DISTINCT calling_party_imsi, start_date, imei_str
    FROM accepted
    WHERE start_date IS NOT NULL AND regexp_full_match(imei_str, '[0-9]{15}') AND imei_str != repeat('0', 15)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY calling_party_imsi ORDER BY start_date, imei_str) AS place,
        place - row_number() OVER (PARTITION BY calling_party_imsi, imei_str ORDER BY start_date) AS run
    FROM sightings)
SELECT calling_party_imsi, (row_number() OVER in_time)::INT AS period_no, imei_str,
    min(start_date) AS valid_from, max(start_date) AS last_seen,
    lead(min(start_date)) OVER in_time AS valid_to, count(*) AS sighting_count
FROM placed
GROUP BY calling_party_imsi, imei_str, run
WINDOW in_time AS (PARTITION BY calling_party_imsi ORDER BY min(place))
