WITH records AS (
    SELECT string_split(raw_filename, '/')[-1] AS name,
        try_cast(strftime($typed(cust_local_start_date), '%Y%m%d%H') AS INT) AS hour,
        coalesce(regexp_full_match(timezone_of_sgsn, 'UTC[+-][0-9]{2}'), false) AS in_hours,
        if(in_hours, try_cast(timezone_of_sgsn[4:] AS INT) * 60, $typed(timezone_of_sgsn)) AS zone,
        $typed(debit_amount) AS debit
    FROM landed WHERE verdict = 'accepted'
)
SELECT name AS filename, hour AS event_hour, zone::DECIMAL(10, 0) AS timezone_of_sgsn,
    if(name IN (SELECT name FROM records WHERE in_hours), 2024031209, 2024031103)
        AS load_processing_hour,
    count(*) AS record_count, coalesce(sum(debit), 0) AS debit_amount
FROM records
GROUP BY name, hour, zone
