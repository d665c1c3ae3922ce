WITH texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT false, doc_id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark) AS both_tables(is_item, id, text)
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
