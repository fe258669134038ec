WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
),
members AS MATERIALIZED (
    SELECT row_no, shingle, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
),
links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS other_no
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT row_no, doc_id AS reached_id FROM docs
    UNION
    SELECT other_no, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM docs
JOIN (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM members) USING (row_no)
