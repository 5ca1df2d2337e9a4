SELECT time_bucket(INTERVAL 5 MINUTE, dt) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       domain, count(*) AS new_page_count,
       coalesce(list(page_title ORDER BY arrival_seq) FILTER (page_title IS NOT NULL), [])[:2] AS sample_pages
FROM page_creations
WHERE dt IS NOT NULL
GROUP BY window_start, domain
