WITH run AS (
    SELECT time_bucket(INTERVAL 1 HOUR, max(dt)) AS this_hour FROM page_events
), reported AS (
    SELECT count(*) AS pages
    FROM page_events
    WHERE domain IS NOT NULL
      AND dt >= (SELECT this_hour - INTERVAL 6 HOUR FROM run) AND dt < (SELECT this_hour FROM run)
    GROUP BY time_bucket(INTERVAL 1 HOUR, dt), domain
), profiled AS (
    SELECT count(*) AS pages FROM page_events GROUP BY user_name HAVING count(*) >= 5
)
SELECT 'hourly_activity' AS table_name, count(*) AS row_count, coalesce(sum(pages), 0)::BIGINT AS pages_covered
FROM reported
UNION ALL
SELECT 'editor_behavior_patterns', count(*), coalesce(sum(pages), 0)::BIGINT
FROM profiled
