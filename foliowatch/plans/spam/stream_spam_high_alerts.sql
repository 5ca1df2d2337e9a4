WITH spread AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(5))) AS window_start
    FROM page_creations
    WHERE dt IS NOT NULL
), bursts AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_name, user_is_bot,
           count(*) AS total_pages_created, count(DISTINCT domain) AS unique_domains_count,
           max(user_edit_count) AS user_edit_count
    FROM spread
    GROUP BY window_start, user_name, user_is_bot
    HAVING count(*) > 10 AND NOT user_is_bot OR count(DISTINCT domain) > 1 AND max(user_edit_count) <= count(*)
)
SELECT *, 'high' AS severity FROM bursts
