WITH mandatory AS (
    SELECT unnest(['start_time_of_billcycle', 'calling_party_imsi', 'calling_party_number',
            'main_offering_id', 'rating_group', 'be_id']) AS field_name,
        unnest(range(1, 7))::INT AS priority),
counted AS (
    SELECT field_name, priority,
        count(field_position) FILTER (raw_value IS NULL) AS null_rows,
        count(*) FILTER (raw_value = '') AS empty_rows,
        count(*) FILTER (is_unreadable) AS unreadable_rows
    FROM mandatory LEFT JOIN history_values USING (field_name)
    GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM history WHERE error_type = field_name) AS first_missing_rows,
    (priority = 1)::INT * (SELECT count(*) FROM history WHERE start_time_of_billcycle != '' AND NOT prefix_ok)
        AS bad_prefix_rows
FROM counted
