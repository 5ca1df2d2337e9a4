SELECT domain, dt, page_id, page_title, user_name, user_is_bot
FROM page_creations
WHERE domain IS NOT NULL AND dt IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain, dt, page_id ORDER BY arrival_seq DESC) = 1
