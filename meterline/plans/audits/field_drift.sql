WITH before AS (
    SELECT field_name, count(*) AS n,
        count_if(is_missing) AS missing, count_if(is_unreadable) AS unreadable
    FROM history_values GROUP BY ALL),
since AS (
    SELECT field_name, count(*) AS n,
        count_if(is_missing) AS missing, count_if(is_unreadable) AS unreadable
    FROM landed_values GROUP BY ALL)
SELECT field_name,
    b.missing / b.n AS old_missing, s.missing / s.n AS new_missing,
    b.unreadable / b.n AS old_unreadable, s.unreadable / s.n AS new_unreadable,
    (100 * abs(b.missing * s.n - s.missing * b.n) > 3 * b.n * s.n
        OR 100 * abs(b.unreadable * s.n - s.unreadable * b.n) > 3 * b.n * s.n) IS TRUE AS drifted
FROM feed_fields LEFT JOIN before AS b USING (field_name) LEFT JOIN since AS s USING (field_name)
