WITH checked AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS alert_time
    FROM page_creations
    WHERE dt IS NOT NULL
), clocks AS (
    SELECT alert_time, max(max(dt)) OVER earlier AS clock
    FROM checked
    GROUP BY alert_time
    WINDOW earlier AS (ORDER BY alert_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), shares AS (
    SELECT alert_time, time_bucket(INTERVAL 1 MINUTE, dt) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           (sum(count(*) FILTER (user_is_bot)) OVER so_far)::BIGINT AS bot_count,
           (sum(count(*) FILTER (NOT user_is_bot)) OVER so_far)::BIGINT AS human_count
    FROM checked JOIN clocks USING (alert_time)
    WHERE clock IS NULL OR window_start + INTERVAL 2 MINUTE > clock
    GROUP BY alert_time, window_start
    WINDOW so_far AS (PARTITION BY window_start ORDER BY alert_time)
)
SELECT *, floor(10000 * bot_count / nullif(bot_count + human_count, 0) + 0.5) / 100 AS bot_activity,
       bot_activity || '%' AS bot_activity_percentage
FROM shares
WHERE bot_activity > 0.8
