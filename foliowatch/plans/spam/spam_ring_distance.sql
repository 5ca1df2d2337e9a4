WITH RECURSIVE postings AS (
    SELECT DISTINCT user_name, lower(unnest(regexp_extract_all(page_title, 'https?://([A-Za-z0-9.-]+)', 1))) AS host
    FROM page_creations
    WHERE user_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_name, b.user_name AS other FROM postings a JOIN postings b USING (host)
), reached (user_name, hops, nearest_confirmed) USING KEY (user_name) AS (
    SELECT DISTINCT user_name, 0, user_name
    FROM page_creations
    WHERE user_name IS NOT NULL AND page_id IN (SELECT page_id FROM page_reviews WHERE is_spam)
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_confirmed)
    FROM reached JOIN links USING (user_name)
    WHERE other NOT IN (SELECT user_name FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
