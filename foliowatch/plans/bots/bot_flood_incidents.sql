WITH spread AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, dt) - to_minutes(unnest(range(10))) AS window_start
    FROM page_creations
    WHERE user_is_bot AND dt IS NOT NULL
), alerts AS (
    SELECT user_name, window_start, count(*) AS pages,
           window_start > lag(window_start) OVER (PARTITION BY user_name ORDER BY window_start)
               + INTERVAL 10 MINUTE AS opens
    FROM spread
    WHERE user_name IS NOT NULL
    GROUP BY user_name, window_start
    HAVING count(*) > 50
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY window_start) AS incident_no
    FROM alerts
), incidents AS (
    SELECT user_name, min(window_start) AS incident_start, max(window_start) + INTERVAL 10 MINUTE AS incident_end,
           count(*) AS alert_windows, max(pages) AS peak_pages
    FROM numbered
    GROUP BY user_name, incident_no
)
SELECT *, (SELECT count(*) FROM page_creations c
           WHERE c.user_name = i.user_name AND user_is_bot AND dt >= incident_start AND dt < incident_end
          ) AS total_pages
FROM incidents i
