SELECT verdict AS dataset, event_hour,
    count(*) FILTER (erased) AS rows_erased, count(*) FILTER (NOT erased) AS rows_left
FROM (
    SELECT verdict, event_hour, EXISTS (
        SELECT 1 FROM requests AS q
        WHERE request_kind = 'erase' AND q.calling_party_number = r.calling_party_number
            AND coalesce(period_start <= start_date, true) AND coalesce(start_date < period_end, true)
    ) AS erased
    FROM typed AS r
    WHERE verdict != 'unclassified')
GROUP BY ALL
