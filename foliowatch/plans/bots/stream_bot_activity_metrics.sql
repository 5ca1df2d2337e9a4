WITH shares AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, dt) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           count(*) FILTER (user_is_bot) AS bot_count, count(*) FILTER (NOT user_is_bot) AS human_count,
           floor(10000 * bot_count / nullif(bot_count + human_count, 0) + 0.5) / 100 AS bot_activity
    FROM page_creations
    WHERE dt IS NOT NULL
    GROUP BY window_start
)
SELECT window_start, window_end, bot_count, human_count, bot_activity || '%' AS bot_activity_percentage
FROM shares
