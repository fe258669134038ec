WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
passages AS (
    SELECT row_no, place, coalesce(doc_id, 9223372036854775807) AS turn,
        string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY place + 13 <= n_words
),
repeats AS (
    SELECT row_no, place AS start FROM passages QUALIFY turn > min(turn) OVER (PARTITION BY passage)
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places
    ANTI JOIN (SELECT row_no, unnest(range(start, start + 13)) AS place FROM repeats) USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
