SELECT user_name, dt, page_id,
       lag(dt) OVER (PARTITION BY user_name ORDER BY dt) AS previous_dt,
       CAST(floor(epoch(dt)) - floor(epoch(previous_dt)) AS BIGINT) AS gap_seconds
FROM page_events
