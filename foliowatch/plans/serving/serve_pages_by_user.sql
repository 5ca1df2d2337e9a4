SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY dt DESC)::INTEGER AS row_no,
       e.page_id, page_title, e.domain, dt, user_is_bot
FROM read_requests r JOIN page_events e USING (user_name)
WHERE endpoint = 'user_pages' AND coalesce(row_limit, 100) BETWEEN 1 AND 1000
QUALIFY row_no <= coalesce(row_limit, 100)
