WITH pieces AS (
    SELECT session_id, main_node, hot_seq, coalesce(max(total_flux), 0) AS bytes,
        min(start_date) AS start_date, max(end_date) AS end_date,
        bool_or(coalesce(split_cdr_reason, '') = '') AS is_final
    FROM accepted
    WHERE session_id != '' AND hot_seq >= 1
    GROUP BY ALL)
SELECT session_id, main_node, count(*) AS piece_count, (max(hot_seq) - count(*))::BIGINT AS missing_pieces,
    sum(bytes) AS total_flux, min(start_date) AS first_start, max(end_date) AS last_end,
    arg_max(is_final, hot_seq) AS is_closed
FROM pieces
GROUP BY ALL
