WITH by_user AS (
    FROM (FROM page_events UNION ALL BY NAME FROM page_creations)
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, dt ORDER BY arrival_seq IS NULL, arrival_seq DESC) = 1
), by_id AS (
    FROM page_creations
    WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY arrival_seq DESC) = 1
), by_domain AS (
    FROM page_creations
    WHERE domain IS NOT NULL AND dt IS NOT NULL AND page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, dt, page_id ORDER BY arrival_seq DESC) = 1
), judged AS (
    SELECT *, coalesce(page_id IN (SELECT page_id FROM page_reviews WHERE is_spam), false) AS goes
    FROM (SELECT 'page_events' AS table_name, * FROM by_user
          UNION ALL BY NAME SELECT 'pages_by_id' AS table_name, * FROM by_id
          UNION ALL BY NAME SELECT 'pages_by_domain' AS table_name, * FROM by_domain)
)
SELECT table_name, page_id, user_name, domain, dt, page_title,
       count(*) FILTER (NOT goes) OVER (PARTITION BY table_name) AS rows_left
FROM judged
QUALIFY goes
