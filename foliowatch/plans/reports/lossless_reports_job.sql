WITH used AS (
    FROM page_creations WHERE user_name IS NOT NULL AND dt IS NOT NULL AND page_id IS NOT NULL
), stored AS (
    SELECT true AS usual, * FROM used QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY user_name, dt)
    UNION ALL
    SELECT false, * FROM used QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY page_id)
), reported AS (
    SELECT usual, 'hourly_activity' AS report_name, time_bucket(INTERVAL 1 HOUR, dt) AS hour, domain AS subject,
           count(*) AS pages,
           floor(100 * count(*) FILTER (user_is_bot) / greatest(count(*) FILTER (NOT user_is_bot), 1) + 0.5) / 100
               AS measure
    FROM stored
    WHERE domain IS NOT NULL AND dt < (SELECT time_bucket(INTERVAL 1 HOUR, max(dt)) FROM used)
    GROUP BY ALL
    UNION ALL
    SELECT usual, 'editor_behavior_patterns', NULL, user_name, count(*), avg(gap)
    FROM (SELECT *, floor(epoch(dt)) - lag(floor(epoch(dt))) OVER (PARTITION BY usual, user_name ORDER BY dt) AS gap
          FROM stored)
    GROUP BY usual, user_name
    HAVING count(*) >= 5
)
SELECT report_name, hour, subject,
       max(pages) FILTER (usual) AS usual_pages, max(pages) FILTER (NOT usual) AS lossless_pages,
       max(measure) FILTER (usual) AS usual_measure, max(measure) FILTER (NOT usual) AS lossless_measure
FROM reported
GROUP BY ALL
