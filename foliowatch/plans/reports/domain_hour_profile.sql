WITH grid AS (
    SELECT domain, unnest(range(24))::INTEGER AS hour_of_day
    FROM (SELECT DISTINCT domain FROM page_events WHERE domain IS NOT NULL)
), counted AS (
    SELECT g.domain, hour_of_day,
           count(*) FILTER (NOT user_is_bot) AS human_pages, count(*) FILTER (user_is_bot) AS bot_pages
    FROM grid g LEFT JOIN page_events e ON e.domain = g.domain AND hour(dt AT TIME ZONE 'UTC') = hour_of_day
    GROUP BY ALL
)
SELECT *, human_pages / nullif(sum(human_pages) OVER (PARTITION BY domain), 0) AS human_share,
       human_pages > 0
           AND row_number() OVER (PARTITION BY domain ORDER BY human_pages DESC, hour_of_day) = 1 AS is_peak
FROM counted
