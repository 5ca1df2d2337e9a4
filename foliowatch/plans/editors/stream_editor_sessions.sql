WITH marked AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY user_name ORDER BY dt) + INTERVAL 30 MINUTE AS opens
    FROM page_creations
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY dt) AS session_no FROM marked
)
SELECT user_name, min(dt) AS session_start, max(dt) AS session_end, count(*) AS page_count,
       count(*) FILTER (user_is_bot) AS bot_pages, count(DISTINCT domain) AS domain_count
FROM numbered
GROUP BY user_name, session_no
