SELECT arrival_seq, page_title, page_id, user_name, user_is_bot, user_edit_count, domain, dt
FROM page_creations
QUALIFY page_id IS NULL OR row_number() OVER (PARTITION BY page_id ORDER BY arrival_seq) = 1
