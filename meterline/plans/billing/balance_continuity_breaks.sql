WITH slots AS (
    SELECT unnest([*COLUMNS('^acct_balance_id_\d')]) AS acct_balance_id, end_date, cdr_id, cdr_sub_id,
        unnest([*COLUMNS('^cur_balance_\d')]) AS cur, unnest([*COLUMNS('^chg_balance_\d')]) AS chg
    FROM accepted
    WHERE re_rating_times = 0)
SELECT acct_balance_id, end_date, cdr_id, cdr_sub_id,
    lag(cur) OVER (PARTITION BY acct_balance_id ORDER BY end_date, cdr_id, cdr_sub_id, cur, chg)
        AS previous_balance,
    cur::DECIMAL(38, 0) + chg AS opening_balance,
    opening_balance - previous_balance AS difference
FROM (SELECT DISTINCT * FROM slots WHERE COLUMNS(*) IS NOT NULL)
QUALIFY difference != 0
