SELECT field_name, field_position,
    count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (is_unreadable) AS unreadable_rows,
    count(*) FILTER (NOT is_missing AND NOT is_unreadable) AS readable_rows,
    max(length(raw_value))::INT AS max_length,
    min(as_number) AS min_number, max(as_number) AS max_number,
    min(as_time) AS min_time, max(as_time) AS max_time
FROM feed_fields LEFT JOIN history_values USING (field_name, field_position)
GROUP BY ALL
