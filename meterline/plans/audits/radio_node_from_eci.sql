SELECT calling_cell_id, count(*) AS record_count,
    tai, mcc_tai, mnc_tai, tac, ecgi, mcc_ecgi, mnc_ecgi, eci,
    CASE WHEN eci BETWEEN 0 AND 268435455 THEN eci::BIGINT // 256 END::INT AS enodeb,
    CASE WHEN eci BETWEEN 0 AND 268435455 THEN eci::BIGINT % 256 END::SMALLINT AS cell_id
FROM accepted
WHERE calling_cell_id != ''
GROUP BY ALL
