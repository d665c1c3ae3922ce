WITH lines AS (
    SELECT $typed(be_id) AS brand, $typed(start_date) AS started, $typed(debit_amount) AS debit,
        array_to_string(
            [if(contains(field, '|'), '"' || field || '"', coalesce(field, '')) FOR field IN $raw_fields],
            '|') AS line
    FROM history
    WHERE verdict = 'accepted' AND NOT regexp_matches(array_to_string($raw_fields, ''), '["\r\n]')
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY started NULLS FIRST, line) - 1 AS place
    FROM lines
)
SELECT brand AS be_id, place // 1000 + 1 AS file_no, place % 1000 + 1 AS line_no, line,
    count(*) OVER same_file AS file_records, coalesce(sum(debit) OVER same_file, 0) AS file_debit
FROM placed
WINDOW same_file AS (PARTITION BY brand, place // 1000)
