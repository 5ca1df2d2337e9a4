SELECT CASE WHEN event_day IS NULL AND domain IS NULL THEN 'total'
            WHEN event_day IS NULL THEN 'domain'
            WHEN domain IS NULL THEN 'day'
            ELSE 'day_domain' END AS grain,
       event_day, domain, count(*) AS pages_created, count(DISTINCT user_name) AS unique_authors,
       floor(100 * count(*) FILTER (user_is_bot) / greatest(count(*) FILTER (NOT user_is_bot), 1) + 0.5) / 100
           AS bot_human_ratio
FROM (SELECT *, (dt AT TIME ZONE 'UTC')::DATE AS event_day FROM page_events WHERE domain IS NOT NULL)
GROUP BY CUBE (event_day, domain)
HAVING count(*) > 0
