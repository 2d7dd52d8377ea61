WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
split AS (SELECT kind, id, regexp_extract_all($ascii_lower_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts),
item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split
    WHERE kind = 'item' AND len(words) > 0
),
passages AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM item_windows)
    WHERE kind = 'document'
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS word
    FROM passages JOIN item_windows USING (size, passage)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found ON id = doc_id
WHERE kind = 'document'
