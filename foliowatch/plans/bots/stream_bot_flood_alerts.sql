WITH spread AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(10))) AS window_start
    FROM page_creations
    WHERE user_is_bot AND dt IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, user_name, count(*) AS bot_pages
FROM spread
GROUP BY window_start, user_name
HAVING count(*) > 50
