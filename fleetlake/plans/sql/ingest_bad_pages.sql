SELECT page_id, poll_id, page_offset, fetched_at, http_status,
    CASE WHEN http_status < 400 THEN 'unreadable' ELSE 'failed' END AS outcome
FROM requests WHERE NOT good
