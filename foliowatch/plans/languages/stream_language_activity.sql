-- unique_authors is exact here; the query estimates it.
WITH metrics AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, dt) AS window_start, domain, count(*) AS new_page_count,
           count(DISTINCT user_name) AS unique_authors,
           floor(100 * sum(length(page_title)) / count(page_title) + 0.5) / 100 AS average_title_length,
           coalesce(count(*) - lag(count(*)) OVER (PARTITION BY domain ORDER BY window_start), 0) AS trend
    FROM page_creations
    WHERE dt IS NOT NULL AND domain IS NOT NULL
    GROUP BY window_start, domain
)
SELECT * FROM metrics
