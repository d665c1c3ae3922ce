SELECT event_hour, count(*) AS record_count, count(DISTINCT raw_filename) AS file_count,
    count(*) FILTER (delay IS NULL) AS unknown_rows,
    count(*) FILTER (delay > 21600) AS over_6h_rows,
    count(*) FILTER (delay > 86400) AS over_24h_rows,
    max(delay) AS max_lag_seconds, max(modified_at) AS last_arrival
FROM (
    SELECT event_hour, raw_filename, modified_at,
        floor((epoch_us(modified_at) - epoch_us(end_date)) / 1e6)::BIGINT AS delay
    FROM accepted LEFT JOIN listing ON raw_filename = file_path)
GROUP BY ALL
