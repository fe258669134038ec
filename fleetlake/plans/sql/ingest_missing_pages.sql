WITH polls AS (
    SELECT poll_id, min(page_limit) AS step,
        max(CASE WHEN good AND json_type(doc, '$.result.total') IN ('BIGINT', 'UBIGINT')
            THEN CAST(doc ->> '$.result.total' AS BIGINT) END) AS total
    FROM requests GROUP BY poll_id
),
expected AS (SELECT poll_id, unnest(range(0, greatest(total, 1), step)) AS page_offset FROM polls)
SELECT poll_id, page_offset, count(page_id) AS attempts,
    first(http_status ORDER BY fetched_at DESC, page_id DESC) AS last_status
FROM expected LEFT JOIN requests USING (poll_id, page_offset)
GROUP BY poll_id, page_offset
HAVING NOT coalesce(bool_or(good), false)
