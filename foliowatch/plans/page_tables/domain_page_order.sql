WITH kept AS (
    SELECT * FROM page_events
    WHERE domain IS NOT NULL AND page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, dt, page_id ORDER BY user_name) = 1
)
SELECT domain, dt, page_id, row_number() OVER (PARTITION BY domain ORDER BY dt DESC, page_id) AS row_no,
       page_title, user_name, user_is_bot
FROM kept
