SELECT request_id, c.page_id, page_title, c.domain, c.user_name, user_is_bot, dt
FROM read_requests r JOIN page_creations c ON c.page_id = lower(r.page_id)
WHERE endpoint = 'page' AND regexp_full_match(r.page_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrival_seq DESC) = 1
