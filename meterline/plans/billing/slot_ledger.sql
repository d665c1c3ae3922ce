WITH families AS (
    SELECT cdr_id, cdr_sub_id, re_rating_times, 'acct' AS family,
        [*COLUMNS('^acct_id_\d')] AS owners, [*COLUMNS('^acct_balance_id_\d')] AS items,
        [*COLUMNS('^balance_type_\d')] AS kinds, [*COLUMNS('^chg_balance_\d')] AS amounts,
        [*COLUMNS('^cur_balance_\d')] AS rests, [*COLUMNS('^currency_id_\d')] AS units,
        [*COLUMNS('^oper_type_acct_\d')] AS operations
    FROM accepted
    UNION ALL
    SELECT cdr_id, cdr_sub_id, re_rating_times, 'fu',
        [*COLUMNS('^fu_own_id_\d')], [*COLUMNS('^free_unit_id_\d')], [*COLUMNS('^free_unit_type_\d')],
        [*COLUMNS('^chg_amount_\d')], [*COLUMNS('^cur_amount_\d')], [*COLUMNS('^fu_measure_id_\d')],
        [*COLUMNS('^oper_type_fu_\d')]
    FROM accepted
    UNION ALL
    SELECT cdr_id, cdr_sub_id, re_rating_times, 'ba',
        [*COLUMNS('^acct_id_ba_')], [*COLUMNS('^acct_balance_id_ba_')], [*COLUMNS('^balance_type_ba_')],
        [*COLUMNS('^bonus_amount_ba_')], [*COLUMNS('^current_balance_ba_')],
        [*COLUMNS('^currency_id_ba_')], [*COLUMNS('^oper_type_ba_')]
    FROM accepted
    UNION ALL
    SELECT cdr_id, cdr_sub_id, re_rating_times, 'bfu',
        [*COLUMNS('^fu_own_id_bfu_')], [*COLUMNS('^free_unit_id_bfu_')], [*COLUMNS('^free_unit_type_bfu_')],
        [*COLUMNS('^bonus_amount_bfu_')], [*COLUMNS('^current_amount_bfu_')],
        [*COLUMNS('^fu_measure_id_bfu_')], [*COLUMNS('^oper_type_bfu_')]
    FROM accepted)
SELECT *
FROM (
    SELECT cdr_id, cdr_sub_id, re_rating_times, family, unnest(range(1, 11))::INT AS slot_no,
        unnest(owners) AS owner_id, unnest(items) AS item_id, unnest(kinds) AS item_type,
        unnest(amounts) AS amount, unnest(rests) AS remaining, unnest(units) AS unit_id,
        unnest(operations) AS oper_type
    FROM families)
WHERE item_id IS NOT NULL
