WITH counts AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, dt) AS window_start, domain, count(*) AS pages
    FROM page_creations
    WHERE dt IS NOT NULL AND domain IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT domain, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM counts
    GROUP BY domain
), filled AS (
    SELECT window_start, domain, coalesce(pages, 0) AS new_page_count
    FROM grid LEFT JOIN counts USING (window_start, domain)
)
SELECT *, coalesce(new_page_count - lag(new_page_count) OVER in_time, 0) AS trend,
       avg(new_page_count) OVER (in_time ROWS 59 PRECEDING) AS moving_average
FROM filled
WINDOW in_time AS (PARTITION BY domain ORDER BY window_start)
