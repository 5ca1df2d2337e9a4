-- The text of the messages is left out.
WITH shares AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, dt) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           count(*) FILTER (user_is_bot) AS bot_count, count(*) FILTER (NOT user_is_bot) AS human_count,
           floor(10000 * bot_count / nullif(bot_count + human_count, 0) + 0.5) / 100 AS bot_activity
    FROM page_creations
    WHERE dt IS NOT NULL
    GROUP BY window_start
), spread AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(10))) AS window_start
    FROM page_creations
    WHERE user_is_bot AND dt IS NOT NULL
)
SELECT 'flood' AS kind, window_start, user_name, count(*) AS bot_pages
FROM spread
GROUP BY window_start, user_name
HAVING count(*) > 50
UNION ALL
SELECT 'share', window_start, NULL, bot_count FROM shares WHERE bot_activity > 0.8
