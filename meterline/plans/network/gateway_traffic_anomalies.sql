WITH counts AS (
    SELECT main_node, date_trunc('hour', cust_local_start_date) AS at_hour, count(*) AS n
    FROM accepted
    WHERE event_hour IS NOT NULL AND session_id != ''
    GROUP BY ALL),
pairs AS (
    SELECT main_node, unnest((SELECT list(DISTINCT at_hour) FROM counts)) AS at_hour
    FROM (SELECT DISTINCT main_node FROM counts)),
compared AS (
    SELECT p.main_node, strftime(p.at_hour, '%Y%m%d%H')::INT AS event_hour,
        max(coalesce(n, 0)) FILTER (days_back = 0) AS observed,
        median(coalesce(n, 0)) FILTER (days_back > 0)::BIGINT AS expected
    FROM (SELECT *, unnest(range(8)) AS days_back FROM pairs) AS p
    LEFT JOIN counts AS c ON c.main_node = p.main_node AND c.at_hour = p.at_hour - days_back * INTERVAL 1 DAY
    GROUP BY ALL)
SELECT *,
    CASE WHEN observed <= expected / 4 THEN 'drop'
        WHEN observed >= 2 * expected THEN 'surge'
        ELSE 'normal' END AS verdict
FROM compared
WHERE expected > 0
