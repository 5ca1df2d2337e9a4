WITH merged AS (
    SELECT * FROM (FROM page_events UNION ALL BY NAME FROM page_creations)
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq IS NULL, arrival_seq DESC) = 1
), used AS (
    SELECT * FROM merged WHERE user_name IN (SELECT user_name FROM page_creations WHERE dt IS NOT NULL)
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
SELECT user_name, (SELECT count(*) FROM page_events e WHERE e.user_name = p.user_name) AS pages_before,
       * EXCLUDE (user_name)
FROM profiles p
