WITH RECURSIVE links AS (
    SELECT DISTINCT calling_party_imsi AS sim, imei_str AS device
    FROM accepted
    WHERE regexp_full_match(imei_str, '[0-9]{15}') AND imei_str != repeat('0', 15)),
reach (sim, other) AS (
    SELECT sim, sim FROM links
    UNION
    SELECT reach.sim, far.sim
    FROM reach JOIN links AS near ON near.sim = reach.other JOIN links AS far USING (device))
SELECT reach.sim AS calling_party_imsi, min(other) AS group_imsi,
    count(DISTINCT other) AS sim_count, count(DISTINCT device) AS device_count
FROM reach JOIN links ON links.sim = reach.other
GROUP BY ALL
