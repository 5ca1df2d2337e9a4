-- The samples are left out.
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
    SELECT domain, alert_time AS counted_at, time_bucket(INTERVAL 5 MINUTE, dt) AS slot_start,
           slot_start - to_minutes(5 * unnest(range(12))) AS window_start
    FROM checked JOIN clocks USING (alert_time)
    WHERE clock IS NULL OR slot_start + INTERVAL 65 MINUTE > clock
), slots AS (
    SELECT alert_time, m.window_start, m.domain, slot_start, count(*) AS pages
    FROM (SELECT DISTINCT window_start, domain, counted_at AS alert_time FROM spread) m
    JOIN spread s ON s.window_start = m.window_start AND s.domain IS NOT DISTINCT FROM m.domain
                 AND counted_at <= alert_time
    GROUP BY ALL
)
SELECT alert_time, window_start, window_start + INTERVAL 1 HOUR AS window_end, 'activity_spike' AS alert_type, domain,
       max(pages) AS pages_last_5min, floor(100 * sum(pages) / count(*) + 0.5) / 100 AS avg_pages_per_5min,
       max(pages) * count(*) / sum(pages) AS spike_ratio
FROM slots
GROUP BY alert_time, window_start, domain
HAVING spike_ratio >= 3
