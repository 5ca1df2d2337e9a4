WITH batched AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, arrived_at) AS batch_start,
           time_bucket(INTERVAL 1 MINUTE, dt) AS window_start
    FROM page_creations
    WHERE dt IS NOT NULL
), cutoffs AS (
    SELECT batch_start,
           (SELECT max(dt) - INTERVAL 1 MINUTE FROM batched e WHERE e.batch_start < b.batch_start) AS cutoff
    FROM (SELECT DISTINCT batch_start FROM batched) b
)
SELECT window_start, count(*) AS accepted_rows,
       count(*) FILTER (user_is_bot) AS bot_count, count(*) FILTER (NOT user_is_bot) AS human_count
FROM batched JOIN cutoffs USING (batch_start)
WHERE cutoff IS NULL OR window_start + INTERVAL 1 MINUTE > cutoff
GROUP BY window_start
