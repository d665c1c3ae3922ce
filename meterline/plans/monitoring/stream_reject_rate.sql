SELECT main_node, period_start, count(*) AS record_count,
    count(*) FILTER (verdict = 'rejected') AS rejected_rows,
    count(*) FILTER (verdict = 'unclassified') AS unclassified_rows,
    count(*) >= 5 AND 4 * count(*) FILTER (verdict != 'accepted') > count(*) AS is_alert
FROM (
    SELECT main_node, verdict,
        time_bucket(INTERVAL 15 MINUTES, create_date) - unnest(range(4)) * INTERVAL 15 MINUTES AS period_start
    FROM typed
    WHERE create_date IS NOT NULL)
GROUP BY ALL
