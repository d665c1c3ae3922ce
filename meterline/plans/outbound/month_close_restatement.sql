WITH versions AS (
    SELECT billing_month, cdr_id, cdr_sub_id, default_acct_id, debit_amount,
        coalesce(modified_at < last_day(cust_local_start_date) + INTERVAL 36 HOUR, false) AS on_time,
        row_number() OVER (PARTITION BY billing_month, cdr_id, cdr_sub_id ORDER BY
            re_rating_times DESC NULLS LAST, create_date DESC NULLS LAST,
            debit_amount DESC NULLS LAST, default_acct_id DESC NULLS LAST) AS place
    FROM accepted LEFT JOIN listing ON raw_filename = file_path
    WHERE cdr_id IS NOT NULL AND cdr_sub_id IS NOT NULL AND billing_month IS NOT NULL
),
marked AS (
    SELECT *, min(place) FILTER (on_time) OVER (PARTITION BY billing_month, cdr_id, cdr_sub_id)
        AS closed_place
    FROM versions
)
SELECT billing_month, default_acct_id,
    count(*) FILTER (place = closed_place) AS closed_records,
    coalesce(sum(debit_amount) FILTER (place = closed_place), 0) AS closed_debit,
    count(*) FILTER (closed_place IS NULL) AS late_records,
    coalesce(sum(debit_amount) FILTER (closed_place IS NULL), 0) AS late_debit,
    coalesce(sum(debit_amount) FILTER (place = 1), 0) AS final_debit,
    final_debit - closed_debit - late_debit AS adjustment
FROM marked
WHERE place = 1 OR place = closed_place
GROUP BY billing_month, default_acct_id
