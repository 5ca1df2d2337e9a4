WITH kept AS (
    SELECT * FROM page_creations
    WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, dt, page_id ORDER BY arrival_seq DESC) = 1
), asked AS (
    SELECT request_id, domain, coalesce(row_limit, 100) AS at_most,
           coalesce(from_ts, requested_at - INTERVAL 24 HOUR) AS earliest, coalesce(to_ts, requested_at) AS latest
    FROM read_requests
    WHERE endpoint = 'domain_pages'
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY dt DESC, page_id)::INTEGER AS row_no,
       page_id, page_title, user_name, user_is_bot, dt
FROM asked JOIN kept USING (domain)
WHERE at_most BETWEEN 1 AND 1000 AND earliest < latest AND dt BETWEEN earliest AND latest
QUALIFY row_no <= at_most
