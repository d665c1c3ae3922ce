SELECT (3 - grouping(be_id) - grouping(main_offering_id) - grouping(rating_group))::INT AS depth,
    be_id, main_offering_id, rating_group,
    count(*) AS record_count, count(DISTINCT calling_party_imsi) AS sim_count,
    coalesce(sum(total_flux), 0) AS total_flux, coalesce(sum(debit_amount), 0) AS debit_amount
FROM (
    SELECT * FROM accepted
    QUALIFY cdr_id IS NULL OR cdr_sub_id IS NULL OR row_number() OVER (
        PARTITION BY cdr_id, cdr_sub_id
        ORDER BY re_rating_times DESC NULLS LAST, create_date DESC NULLS LAST,
            debit_amount DESC NULLS LAST, total_flux DESC NULLS LAST,
            be_id DESC, main_offering_id DESC, rating_group DESC, calling_party_imsi DESC) = 1)
GROUP BY ROLLUP (be_id, main_offering_id, rating_group)
HAVING count(*) > 0
