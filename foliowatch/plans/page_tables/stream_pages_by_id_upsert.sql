SELECT page_id, page_title, domain, user_name, user_is_bot, dt
FROM page_creations
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY arrival_seq DESC) = 1
