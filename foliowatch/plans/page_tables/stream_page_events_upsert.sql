SELECT user_name, page_id, user_is_bot, dt, domain, page_title
FROM (FROM page_events UNION ALL BY NAME FROM page_creations)
WHERE user_name IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq IS NULL, arrival_seq DESC) = 1
