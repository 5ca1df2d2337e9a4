WITH checked AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at) + INTERVAL 1 MINUTE AS alert_time
    FROM page_creations
    WHERE dt IS NOT NULL
), clocks AS (
    SELECT alert_time, max(max(dt)) OVER earlier AS clock
    FROM checked
    GROUP BY alert_time
    WINDOW earlier AS (ORDER BY alert_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), spread AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(5))) AS window_start
    FROM checked JOIN clocks USING (alert_time)
), states AS (
    SELECT DISTINCT alert_time, window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_name, user_is_bot,
           count(*) OVER so_far AS total_pages_created,
           count(DISTINCT domain) OVER so_far AS unique_domains_count,
           max(user_edit_count) OVER so_far AS user_edit_count
    FROM spread
    WHERE clock IS NULL OR window_start + INTERVAL 7 MINUTE > clock
    WINDOW so_far AS (PARTITION BY window_start, user_name, user_is_bot ORDER BY alert_time)
)
SELECT *, 'high' AS severity
FROM states
WHERE total_pages_created > 10 AND NOT user_is_bot
   OR unique_domains_count > 1 AND user_edit_count <= total_pages_created
