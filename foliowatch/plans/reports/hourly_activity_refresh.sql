WITH merged AS (
    SELECT * FROM (FROM page_events UNION ALL BY NAME FROM page_creations)
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq IS NULL, arrival_seq DESC) = 1
), earlier AS (
    SELECT time_bucket(INTERVAL 1 HOUR, dt) AS hour, domain, count(*) AS pages FROM page_events GROUP BY ALL
), later AS (
    SELECT time_bucket(INTERVAL 1 HOUR, dt) AS hour, domain, count(*) AS pages,
           count(DISTINCT user_name) AS authors,
           floor(100 * count(*) FILTER (user_is_bot) / greatest(count(*) FILTER (NOT user_is_bot), 1) + 0.5) / 100
               AS ratio
    FROM merged
    GROUP BY ALL
)
SELECT hour, domain, coalesce(earlier.pages, 0) AS pages_before, coalesce(later.pages, 0) AS pages_created,
       coalesce(authors, 0) AS unique_authors, coalesce(ratio, 0) AS bot_human_ratio
FROM earlier FULL JOIN later USING (hour, domain)
WHERE domain IS NOT NULL
  AND hour IN (SELECT time_bucket(INTERVAL 1 HOUR, dt) FROM page_creations WHERE user_name IS NOT NULL)
