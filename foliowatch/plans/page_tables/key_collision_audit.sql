WITH marked AS (
    SELECT user_name, dt, page_id,
           arrival_seq = max(arrival_seq) OVER instant AS is_stored,
           count(DISTINCT page_id) OVER instant > 1 AS collides
    FROM page_creations
    WHERE user_name IS NOT NULL AND dt IS NOT NULL
    WINDOW instant AS (PARTITION BY user_name, dt)
)
SELECT user_name,
       count(DISTINCT page_id) AS pages_seen,
       count(DISTINCT page_id) FILTER (is_stored) AS pages_stored,
       pages_seen - pages_stored AS pages_lost,
       pages_lost / pages_seen AS lost_share,
       count(DISTINCT dt) FILTER (collides) AS colliding_instants
FROM marked
GROUP BY user_name
HAVING pages_lost > 0
