WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) AS minute_start FROM page_creations WHERE dt IS NOT NULL
), slots AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, dt) AS slot_start, domain, count(*) AS pages FROM timed GROUP BY ALL
), raised (raised_for, alert_name, topic) AS (
    SELECT window_start, 'activity_spike_alerts', 'breaking-news-alerts'
    FROM (SELECT *, slot_start - to_minutes(5 * unnest(range(12))) AS window_start FROM slots)
    GROUP BY window_start, domain
    HAVING max(pages) * count(*) >= 3 * sum(pages)
    UNION ALL
    SELECT time_bucket(INTERVAL 10 MINUTE, dt) AS window_start, 'keyword_burst_alerts', 'breaking-news-alerts'
    FROM (SELECT dt, unnest(string_split(lower(page_title), ' ')) AS keyword FROM timed)
    WHERE length(keyword) >= 3 AND keyword NOT IN ('the', 'file', 'and', 'out')
    GROUP BY window_start, keyword
    HAVING count(*) >= 5
    UNION ALL
    SELECT minute_start, 'bot_share_alerts', 'bot-alerts'
    FROM timed
    GROUP BY minute_start
    HAVING floor(10000 * count(*) FILTER (user_is_bot) / nullif(count(user_is_bot), 0) + 0.5) > 80
    UNION ALL
    SELECT window_start, 'bot_flood_alerts', 'bot-alerts'
    FROM (SELECT user_name, minute_start - to_minutes(unnest(range(10))) AS window_start FROM timed WHERE user_is_bot)
    GROUP BY window_start, user_name
    HAVING count(*) > 50
    UNION ALL
    SELECT dt, 'spam_low_alerts', 'spam-alerts' FROM page_creations WHERE length(page_title) NOT BETWEEN 4 AND 39
    UNION ALL
    SELECT dt, 'spam_medium_alerts', 'spam-alerts'
    FROM page_creations
    WHERE regexp_matches(page_title, 'https?://[^[:space:]]')
       OR regexp_matches(page_title, '\d[-.[:space:]]?\(?\d{1,3}\)?[-.[:space:]]?\d{1,4}[-.[:space:]]?\d')
       OR regexp_matches(page_title, '(\d[^\n\r\x{85}\x{2028}\x{2029}]*){7}')
    UNION ALL
    SELECT window_start, 'spam_high_alerts', 'spam-alerts'
    FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM timed)
    GROUP BY window_start, user_name, user_is_bot
    HAVING count(*) > 10 AND NOT user_is_bot OR count(DISTINCT domain) > 1 AND max(user_edit_count) <= count(*)
)
SELECT time_bucket(INTERVAL 1 HOUR, raised_for) AS hour, alert_name, topic, count(*) AS alert_count
FROM raised
GROUP BY ALL
