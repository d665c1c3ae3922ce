WITH records AS (
    SELECT string_split(session_id, '.')[1] AS main_node,
        $typed(cust_local_start_date)::DATE AS local_day,
        CASE verdict WHEN 'rejected' THEN coalesce(error_type, 'billcycle_prefix') ELSE verdict END AS cause,
        $typed(debit_amount) AS debit,
        count(*) OVER (PARTITION BY main_node, local_day) AS all_rows
    FROM history)
SELECT main_node, local_day, cause, count(*) AS bad_rows, coalesce(sum(debit), 0) AS debit_amount,
    count(*) / max(all_rows) AS bad_share
FROM records
WHERE cause != 'accepted'
GROUP BY ALL
