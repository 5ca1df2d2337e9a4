WITH RECURSIVE candidates AS (
    SELECT * FROM page_creations
    WHERE user_name IS NOT NULL AND dt IS NOT NULL AND length(page_title) NOT BETWEEN 4 AND 39
), pauses AS (
    SELECT user_name, min(dt) AS dt FROM candidates GROUP BY user_name
    UNION ALL
    SELECT p.user_name, min(c.dt)
    FROM pauses p JOIN candidates c ON c.user_name = p.user_name AND c.dt >= p.dt + INTERVAL 10 MINUTE
    GROUP BY p.user_name
)
SELECT first(arrival_seq ORDER BY c.dt, arrival_seq) AS arrival_seq, p.user_name, p.dt,
       first(page_title ORDER BY c.dt, arrival_seq) AS page_title, count(*) - 1 AS held_back
FROM pauses p
JOIN candidates c ON c.user_name = p.user_name AND c.dt >= p.dt AND c.dt < p.dt + INTERVAL 10 MINUTE
GROUP BY p.user_name, p.dt
