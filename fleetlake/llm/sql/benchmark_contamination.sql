WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
places AS (
    SELECT row_no, is_item, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM texts
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
),
sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
),
passages AS MATERIALIZED (
    SELECT row_no, is_item, item_id, start, size, array_to_string(run[1 : size], ' ') AS passage
    FROM runs JOIN sizes ON start + size <= n_words AND (NOT is_item OR size = least(n_words, 13))
),
hits AS (
    SELECT doc.row_no, item.item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
),
totals AS (
    SELECT row_no, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
