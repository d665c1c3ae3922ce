WITH located AS (
    SELECT *, coalesce(eci, $short_cell_number) AS cell_number FROM accepted
    WHERE roam_state = 0 AND cust_local_start_date IS NOT NULL
),
visits AS (
    SELECT DISTINCT calling_party_imsi AS sim, (cell_number::BIGINT // 256)::INT AS station,
        date_trunc('hour', cust_local_start_date) AS moment
    FROM located WHERE cell_number BETWEEN 0 AND 268435455
),
homes AS (
    SELECT sim, station AS home_enodeb FROM visits WHERE hour(moment) NOT BETWEEN 7 AND 19
    GROUP BY sim, station
    QUALIFY row_number() OVER (PARTITION BY sim ORDER BY count(*) DESC, station) = 1
),
workplaces AS (
    SELECT sim, station AS work_enodeb FROM visits
    WHERE hour(moment) BETWEEN 9 AND 17 AND isodow(moment) <= 5
    GROUP BY sim, station
    QUALIFY row_number() OVER (PARTITION BY sim ORDER BY count(*) DESC, station) = 1
)
SELECT home_enodeb, work_enodeb, count(*) AS sim_count,
    count(*) / sum(count(*)) OVER (PARTITION BY home_enodeb) AS home_share
FROM homes JOIN workplaces USING (sim)
GROUP BY home_enodeb, work_enodeb
