WITH authors AS (
    SELECT time_bucket(INTERVAL 1 HOUR, dt) AS hour, domain, user_name, user_is_bot, count(*) AS page_count
    FROM page_creations
    WHERE dt IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    GROUP BY ALL
)
SELECT hour, domain,
       row_number() OVER (
           PARTITION BY hour, domain ORDER BY page_count DESC, user_name, user_is_bot NULLS FIRST
       )::INTEGER AS rank_no,
       user_name, user_is_bot, page_count
FROM authors
QUALIFY rank_no <= 10
