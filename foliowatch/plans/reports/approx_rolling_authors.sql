-- The author counts are exact here; the query estimates them.
WITH authors AS (
    SELECT time_bucket(INTERVAL 1 HOUR, dt) AS hour, domain, user_name, count(*) AS pages
    FROM page_events
    GROUP BY ALL
)
SELECT h.hour, h.domain,
       sum(pages) FILTER (a.hour > h.hour - INTERVAL 24 HOUR)::BIGINT AS pages_24h,
       sum(pages)::BIGINT AS pages_168h,
       count(DISTINCT user_name) FILTER (a.hour > h.hour - INTERVAL 24 HOUR) AS authors_24h,
       count(DISTINCT user_name) AS authors_168h
FROM (SELECT DISTINCT hour, domain FROM authors) h
JOIN authors a ON a.domain = h.domain AND a.hour BETWEEN h.hour - INTERVAL 167 HOUR AND h.hour
GROUP BY h.hour, h.domain
