WITH sightings AS (
    SELECT DISTINCT calling_party_imsi, start_date, (cell // 256)::INT AS station
    FROM (SELECT *, coalesce(eci::BIGINT, $short_cell_number) AS cell FROM accepted)
    WHERE roam_state = 0 AND start_date IS NOT NULL AND cell BETWEEN 0 AND 268435455),
moves AS (
    SELECT calling_party_imsi, station AS from_enodeb, lead(station) OVER in_time AS to_enodeb
    FROM sightings
    WINDOW in_time AS (PARTITION BY calling_party_imsi ORDER BY start_date, station)
    QUALIFY to_enodeb != station AND lead(start_date) OVER in_time <= start_date + INTERVAL 1 HOUR)
SELECT from_enodeb, to_enodeb, count(*) AS move_count, count(DISTINCT calling_party_imsi) AS sim_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_enodeb) AS out_share
FROM moves
GROUP BY from_enodeb, to_enodeb
