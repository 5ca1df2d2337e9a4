WITH RECURSIVE postings AS (
    SELECT DISTINCT user_name, lower(unnest(regexp_extract_all(page_title, 'https?://([A-Za-z0-9.-]+)', 1))) AS host
    FROM page_creations
    WHERE user_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_name, b.user_name AS other FROM postings a JOIN postings b USING (host)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.user_name, l.other FROM reach r JOIN links l ON l.user_name = r.other
)
SELECT r.user_name, min(other) AS ring_id, count(DISTINCT other) AS ring_accounts,
       count(DISTINCT host) AS ring_hosts
FROM reach r JOIN postings p ON p.user_name = r.other
GROUP BY r.user_name
