WITH sessions AS (
    SELECT session_id, main_node, min(start_date) AS opens, max(end_date) AS closes
    FROM accepted
    WHERE session_id != '' AND start_date < end_date
    GROUP BY ALL),
openings AS (
    SELECT s.main_node, s.session_id, s.opens, count(*) AS open_then
    FROM sessions AS s JOIN sessions AS o
        ON s.main_node = o.main_node AND o.opens <= s.opens AND s.opens < o.closes
    GROUP BY ALL)
SELECT main_node, opens::DATE AS utc_day, count(*) AS sessions_opened, max(open_then) AS peak_sessions,
    first(opens ORDER BY open_then DESC, opens) AS peak_at
FROM openings
GROUP BY ALL
