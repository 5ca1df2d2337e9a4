WITH spread AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(10))) AS window_start
    FROM page_creations
    WHERE user_is_bot AND dt IS NOT NULL
), added AS (
    SELECT time_bucket(INTERVAL 6 HOUR, arrived_at) AS batch_start, window_start, user_name, count(*) AS pages
    FROM spread
    GROUP BY ALL
)
SELECT batch_start, window_start, user_name,
       sum(pages) OVER (PARTITION BY window_start, user_name ORDER BY batch_start)::BIGINT AS bot_pages
FROM added
QUALIFY bot_pages > 50
