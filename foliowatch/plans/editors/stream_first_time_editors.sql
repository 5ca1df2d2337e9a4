WITH firsts AS (
    SELECT *, (SELECT count(*) FROM page_events e WHERE e.user_name = c.user_name) AS history_pages
    FROM page_creations c
    WHERE user_name IS NOT NULL AND domain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, domain ORDER BY arrival_seq) = 1
)
SELECT user_name, domain, CASE WHEN history_pages = 0 THEN 'new_account' ELSE 'new_domain' END AS kind,
       history_pages, arrival_seq, page_id, dt
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM page_events e WHERE e.user_name = f.user_name AND e.domain = f.domain)
