WITH used AS (
    SELECT * FROM page_events
), described AS (
    SELECT *, floor(epoch(dt)) - lag(floor(epoch(dt))) OVER (PARTITION BY user_name ORDER BY dt) AS gap,
           count(*) OVER (PARTITION BY user_name, domain) AS domain_pages
    FROM used
), profiles AS (
    SELECT user_name, count(*) AS total_pages, avg(gap) AS avg_gap_seconds,
           count(DISTINCT domain) AS unique_domains,
           list_sort(list(DISTINCT hour(dt AT TIME ZONE 'UTC')::INTEGER)) AS activity_hours,
           first(domain ORDER BY domain_pages DESC, domain NULLS LAST) AS specialization
    FROM described
    GROUP BY user_name
    HAVING count(*) >= 5
)
SELECT * FROM profiles
