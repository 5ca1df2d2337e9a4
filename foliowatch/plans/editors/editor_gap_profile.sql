WITH gaps AS (
    SELECT user_name,
           (floor(epoch(dt)) - lag(floor(epoch(dt))) OVER (PARTITION BY user_name ORDER BY dt))::BIGINT AS gap
    FROM page_events
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY user_name ORDER BY gap) AS no_greater,
           count(*) OVER (PARTITION BY user_name) AS gap_count
    FROM gaps
    WHERE gap IS NOT NULL
)
SELECT user_name, gap_count, min(gap) AS min_gap_seconds,
       min(gap) FILTER (2 * no_greater >= gap_count) AS median_gap_seconds,
       min(gap) FILTER (10 * no_greater >= 9 * gap_count) AS p90_gap_seconds,
       max(gap) AS max_gap_seconds, stddev_pop(gap) AS stddev_gap_seconds
FROM ranked
WHERE gap_count >= 4
GROUP BY user_name, gap_count
