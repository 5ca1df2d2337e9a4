-- unique_authors is exact here; the query estimates it.
SELECT CASE WHEN event_day IS NULL THEN 'all' ELSE 'day' END AS grain, domain, event_day,
       count(*) AS pages_created, count(DISTINCT user_name) AS unique_authors
FROM (SELECT *, (dt AT TIME ZONE 'UTC')::DATE AS event_day FROM page_events WHERE domain IS NOT NULL)
GROUP BY GROUPING SETS ((domain, event_day), (domain))
