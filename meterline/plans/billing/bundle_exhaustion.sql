WITH slots AS (
    SELECT unnest([*COLUMNS('^free_unit_id_\d')]) AS free_unit_id, cdr_id, cdr_sub_id, end_date,
        unnest([*COLUMNS('^chg_amount_\d')]) AS chg, unnest([*COLUMNS('^cur_amount_\d')]) AS cur
    FROM accepted)
SELECT free_unit_id, count(*) AS draw_count, coalesce(sum(chg), 0) AS used_amount,
    min(end_date) AS first_use,
    first(cur ORDER BY end_date DESC, cur) FILTER (cur IS NOT NULL) AS remaining,
    min(end_date) FILTER (cur <= 0) AS exhausted_at
FROM (SELECT DISTINCT * FROM slots WHERE free_unit_id IS NOT NULL AND end_date IS NOT NULL)
GROUP BY ALL
