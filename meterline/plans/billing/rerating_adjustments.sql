WITH versions AS (
    SELECT cdr_id, cdr_sub_id, re_rating_times,
        first(debit_amount ORDER BY create_date DESC NULLS LAST, debit_amount DESC) AS new_debit
    FROM accepted
    WHERE COLUMNS(['cdr_id', 'cdr_sub_id', 're_rating_times', 'debit_amount']) IS NOT NULL
    GROUP BY ALL)
SELECT cdr_id, cdr_sub_id, re_rating_times,
    lag(re_rating_times) OVER by_version AS previous_version,
    lag(new_debit) OVER by_version AS previous_debit,
    new_debit, new_debit::DECIMAL(38, 0) - previous_debit AS adjustment
FROM versions
WINDOW by_version AS (PARTITION BY cdr_id, cdr_sub_id ORDER BY re_rating_times)
QUALIFY previous_version IS NOT NULL
