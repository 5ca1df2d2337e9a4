WITH halves AS (
    SELECT *, 2 * epoch_us(arrived_at) <= epoch_us(min(arrived_at) OVER ()) + epoch_us(max(arrived_at) OVER ())
              AS before_stop
    FROM page_creations
)
SELECT time_bucket(INTERVAL 1 MINUTE, dt) AS window_start, domain,
       count(*) FILTER (before_stop) AS count_at_stop, count(*) AS new_page_count,
       coalesce(count(*) - lag(count(*)) OVER (PARTITION BY domain ORDER BY window_start), 0) AS trend
FROM halves
WHERE dt IS NOT NULL AND domain IS NOT NULL
GROUP BY window_start, domain
