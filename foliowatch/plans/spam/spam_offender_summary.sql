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
), accounts AS (
    SELECT user_name, count(*) AS page_count,
           count(*) FILTER (length(page_title) NOT BETWEEN 4 AND 39) AS low_alerts,
           count(*) FILTER (
               regexp_matches(page_title, 'https?://[^\s\v]')
               OR regexp_matches(page_title, '\d[-.\s\v]?\(?\d{1,3}\)?[-.\s\v]?\d{1,4}[-.\s\v]?\d')
               OR regexp_matches(page_title, '(\d[^\n\r\x{85}\x{2028}\x{2029}]*){7}')
           ) AS medium_alerts,
           (SELECT count(*) FROM bursts b WHERE b.user_name = c.user_name) AS high_alerts
    FROM page_creations c
    WHERE user_name IS NOT NULL
    GROUP BY user_name
)
SELECT *, CASE WHEN high_alerts > 0 THEN 'high' WHEN medium_alerts > 0 THEN 'medium' ELSE 'low' END
          AS worst_severity
FROM accounts
WHERE low_alerts + medium_alerts + high_alerts > 0
